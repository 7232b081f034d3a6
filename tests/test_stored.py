import datetime as dt

from pyspark.sql import functions as F

from conveyor.jobs import active_users as A
from conveyor.jobs import orders
from conveyor.sources.tables import read_table
from tests.oracle import assert_matches


def close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (2 if exact < 20 else 0.1 * exact)


def test_active_users_come_close_to_exact_counts(spark, sf001, odd):
    for base in (sf001, odd):
        seen = {(r.day, r.msg_key) for r in read_table(spark, base, "topic_messages").where("msg_key is not null").select(F.to_date("broker_ts").alias("day"), "msg_key").distinct().collect()}
        got = {r.day: tuple(r)[1:] for r in A.active_users_day_week_month(spark, base).collect()}
        assert set(got) == {day for day, _ in seen}
        for day, estimates in got.items():
            for span, estimate in zip(A.SPANS, estimates):
                exact = {user for other, user in seen if dt.timedelta(0) <= day - other < dt.timedelta(span)}
                assert close(estimate, len(exact)), (day, span)


def test_days_are_added_one_at_a_time(spark, tmp_out):
    """Made-up users; earlier rows stay as they are, and days without messages count towards a week."""
    path = f"{tmp_out}/days"
    for day in (1, 2, 9):
        A.store_days(spark.range(day, day + 10).select(F.col("id").cast("string").alias("msg_key"), F.lit(dt.datetime(2024, 3, day)).alias("broker_ts")), path)
    got = {r.day.day: (r.users_1, r.users_7, r.users_30) for r in A.active_users(spark.read.parquet(path)).collect()}
    assert got == {1: (10, 10, 10), 2: (10, 11, 11), 9: (10, 10, 18)}


def test_joins_of_stored_tables_need_no_shuffle(spark, sf001):
    assert_matches(orders.orders_accounts_stored_for_joins(spark, sf001, 4), sf001, orders.ORDERS_ACCOUNTS_STORED_SQL)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = orders.orders_accounts_stored_for_joins(spark, sf001, 4)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
