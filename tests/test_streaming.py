import pytest
from pyspark.sql import functions as F

from conveyor.streaming import jobs as J
from conveyor.streaming.landing import land_lanes
from tests.oracle import assert_matches

ALL = "SELECT * FROM topic_messages"
ORACLES = [
    (J.stream_raw_topic_read, J.STREAM_RAW_TOPIC_READ_SQL),
    (J.stream_order_lines_typed, J.STREAM_ORDER_LINES_TYPED_SQL),
    (J.stream_hourly_event_counts, J.STREAM_HOURLY_EVENT_COUNTS_SQL),
    (J.stream_running_counts_per_key, J.STREAM_RUNNING_COUNTS_SQL),
    (J.stream_drop_redelivered, J.STREAM_DROP_REDELIVERED_SQL),
    (J.stream_user_sessions, J.STREAM_USER_SESSIONS_SQL),
    (J.order_lines_load_by_specification, J.ORDER_LINES_LOAD_SQL),
    (J.stream_purchase_paths, J.STREAM_PURCHASE_PATHS_SQL),
    (J.stream_rate_limited_ingest, ALL),
    (J.stream_rolling_file_output, ALL),
]


@pytest.fixture(scope="module")
def many_files(spark, odd, tmp_path_factory):
    """The tables as eight unordered files each."""
    out = str(tmp_path_factory.mktemp("many"))
    for table in ("topic_messages", "shop_orders", "user_accounts", "log_lines"):
        spark.read.parquet(f"{odd}/{table}.parquet").repartition(8).write.parquet(f"{out}/{table}.parquet")
    return out


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_streams_equal_sql_over_the_whole_table(spark, odd, many_files, job, sql):
    assert_matches(job(spark, many_files), odd, sql)


def test_lanes_hold_every_row_once_in_small_files(spark, tmp_out):
    lanes = land_lanes(spark.range(1000).toDF("n"), f"{tmp_out}/many", 100)
    assert len(lanes) == min(10, spark.sparkContext.defaultParallelism) > 1
    rows = [spark.read.parquet(lane).withColumn("file", F.input_file_name()) for lane in lanes]
    assert sorted(r.n for lane in rows for r in lane.collect()) == list(range(1000))
    assert max(r["count"] for lane in rows for r in lane.groupBy("file").count().collect()) <= 100
    [only] = land_lanes(spark.range(0).toDF("n"), f"{tmp_out}/none", 100)
    assert spark.read.parquet(only).count() == 0
