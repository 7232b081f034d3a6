"""Streaming jobs over tables that are replayed as file streams, and the SQL that states their results."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.jobs.orders import typed_order_lines
from conveyor.plans.job import run_job, run_stream_job
from conveyor.session import scratch_path
from conveyor.sources.tables import read_table
from conveyor.streaming import steps
from conveyor.streaming.landing import land_lanes, land_slices
from conveyor.streaming.paths import purchase_paths, state_on_disk
from conveyor.streaming.run import final_per_key, micro_batch_job, run_side_by_side, run_to_files, run_updates
from conveyor.streaming.sources import read_landed

Step = Callable[[DataFrame], DataFrame]
TIMES = {"topic_messages": "broker_ts", "log_lines": "landed_at", "shop_orders": "order_time"}


def _slices(spark: SparkSession, base_dir: str, table: str):
    """The table as a stream, once after each slice has landed."""
    rows, path = read_table(spark, base_dir, table), scratch_path(spark, f"landed-{table}")
    for _ in land_slices(rows, TIMES[table], path):
        yield read_landed(spark, path, rows.schema)


def _appended(spark: SparkSession, base_dir: str, step: Step, table: str = "topic_messages", options: dict | None = None) -> DataFrame:
    """All rows that the step appends over the whole stream."""
    out = scratch_path(spark, "appended")
    for stream in _slices(spark, base_dir, table):
        run_to_files(step(stream), f"{out}/data", f"{out}/ckpt", options=options)
    return spark.read.parquet(f"{out}/data")


def _latest(spark: SparkSession, base_dir: str, step: Step, keys: list[str]) -> DataFrame:
    """The last update of every key over the whole stream of messages."""
    out = scratch_path(spark, "updates")
    for stream in _slices(spark, base_dir, "topic_messages"):
        run_updates(step(stream), f"{out}/data", f"{out}/ckpt")
    return final_per_key(spark, f"{out}/data", keys)


def stream_raw_topic_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic and payload of every message."""
    return _appended(spark, base_dir, lambda s: steps.raw_records(s, ["app_events", "order_lines", "profile_docs"]))


def stream_rate_limited_ingest(spark: SparkSession, base_dir: str, max_rows: int = 10000) -> DataFrame:
    """Every message, in micro-batches of one file of at most ``max_rows`` rows.

    A micro-batch is one task, so streams run side by side, each on its share of the messages;
    they keep no state.
    """
    rows, out = read_table(spark, base_dir, "topic_messages"), scratch_path(spark, "rate-limited")
    lanes = land_lanes(rows, scratch_path(spark, "landed-topic_messages"), max_rows)
    outputs = [f"{out}/{i}" for i in range(len(lanes))]
    run_side_by_side([read_landed(spark, lane, rows.schema, max_files_per_trigger=1) for lane in lanes], outputs)
    return reduce(DataFrame.unionByName, [spark.read.schema(rows.schema).parquet(f"{path}/data") for path in outputs])


def stream_from_start_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages from a start offset in two partitions and from the beginning in all others."""
    return _appended(spark, base_dir, lambda s: steps.from_offsets(s, {("app_events", 0): 50, ("order_lines", 1): 10}))


def stream_order_lines_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines decoded into typed columns."""
    return _appended(spark, base_dir, lambda s: typed_order_lines(s.where((F.col("topic") == "order_lines") & F.col("raw_message").isNotNull())))


def stream_hourly_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and amounts per type in hours of event time."""
    return _latest(spark, base_dir, steps.event_window_counts, ["window_start", "event_type"])


def stream_sliding_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per type in hours that begin every quarter of an hour."""
    return _latest(spark, base_dir, lambda s: steps.event_window_counts(s, "1 hour", "15 minutes").drop("amount_sum"), ["window_start", "event_type"])


def stream_user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of each message key, final once the watermark has passed their end.

    After the last slice one event of its own key lands a year later.  It closes
    every session and stays open itself.
    """
    rows, path, out = read_table(spark, base_dir, "topic_messages"), scratch_path(spark, "landed-sessions"), scratch_path(spark, "sessions")

    def drain() -> None:
        run_to_files(steps.user_sessions(read_landed(spark, path, rows.schema)), f"{out}/data", f"{out}/ckpt")

    for _ in land_slices(rows, "broker_ts", path):
        drain()
    later = F.max("broker_ts") + F.expr("INTERVAL 1 YEAR")
    payload = F.to_json(F.struct(F.date_format(later, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("ts")))
    end = {"topic": F.lit("app_events"), "msg_key": F.lit("end-of-stream"), "raw_message": payload, "broker_ts": later}
    rows.agg(*[end.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in rows.schema]).write.mode("append").parquet(path)
    drain()
    return spark.read.parquet(f"{out}/data")


def stream_running_counts_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages, bad payloads and latest broker time per key."""
    return _latest(spark, base_dir, steps.running_counts_per_key, ["msg_key"])


def stream_drop_redelivered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message once."""
    return _appended(spark, base_dir, steps.drop_redelivered)


def stream_micro_batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per type in each micro-batch."""
    out = scratch_path(spark, "micro-batch")

    def per_batch(batch: DataFrame) -> DataFrame:
        ev = steps.app_events(batch)
        return ev.groupBy(F.lower(F.trim("type")).alias("event_type")).agg(F.count(F.lit(1)).alias("events"))

    def sink(result: DataFrame, batch_id: int) -> None:
        result.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/data/batch={batch_id}")

    for stream in _slices(spark, base_dir, "topic_messages"):
        micro_batch_job(stream, per_batch, [sink], f"{out}/ckpt")
    return spark.read.parquet(f"{out}/data").select("batch_id", "event_type", "events")


def stream_rolling_file_output(spark: SparkSession, base_dir: str, max_rows: int = 100000) -> DataFrame:
    """Every message, written to files of at most ``max_rows`` rows."""
    return _appended(spark, base_dir, lambda s: s, options={"maxRecordsPerFile": max_rows})


def stream_landed_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines with their arrival time."""
    return _appended(spark, base_dir, steps.landed_lines, "log_lines")


def stream_late_rows_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly event counts without events that come over ten minutes late."""
    return _appended(spark, base_dir, lambda s: steps.event_window_counts(s, "1 hour", None, "10 minutes"))


def stream_processing_time_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per topic in minutes of processing time."""
    return _latest(spark, base_dir, steps.processing_time_counts, ["window_start", "topic"])


def stream_purchase_order_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases with the orders that the same user placed within an hour after them."""
    out = scratch_path(spark, "purchase-match")
    for messages, orders in zip(_slices(spark, base_dir, "topic_messages"), _slices(spark, base_dir, "shop_orders")):
        run_to_files(steps.purchase_order_matches(messages, orders), f"{out}/data", f"{out}/ckpt")
    return spark.read.parquet(f"{out}/data")


def stream_purchase_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases with the views and clicks that led to them; users who stay idle for a day are forgotten."""
    with state_on_disk(spark):
        return _appended(spark, base_dir, purchase_paths)


def app_events_stream_enriched_resumable(spark: SparkSession, base_dir: str) -> DataFrame:
    """App events with their user; the stream stops after every slice and resumes from its checkpoint."""
    users = read_table(spark, base_dir, "user_accounts")
    return _appended(spark, base_dir, lambda s: steps.enrich_with_users(s, users))


#: Splits order lines, fits them to the warehouse's types, chooses their shards and writes them by key.
ORDER_LINE_LOAD = {
    "source": [{"plugin": "parquet", "path": "${input}"}],
    "transform": [
        {"plugin": "filter", "condition": "topic = 'order_lines' AND raw_message IS NOT NULL"},
        {"plugin": "split_struct", "fields": "name,age,city,amount,order_time", "separator": ";", "target_field": "parts"},
        {"plugin": "select", "expressions": ["kafka_partition", "msg_offset", "parts.*"]},
        {"plugin": "shard", "weights": [1, 2, 1], "sharding_key": "msg_offset"},
        {
            "plugin": "conform",
            "columns": {"name": "String", "age": "Int32", "city": "Nullable(String)", "amount": "Float64", "order_time": "String"},
            "keep": ["kafka_partition", "msg_offset", "shard"],
        },
    ],
    "sink": [{"plugin": "keyed_table", "table": "${table}", "keys": ["kafka_partition", "msg_offset"], "path": "${root}"}],
}


def order_lines_load_by_specification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load order lines by one specification, once as a batch and once as a stream; rows of both target tables."""

    def target(mode: str) -> dict[str, str]:
        table = f"order_lines_{mode}_{uuid.uuid4().hex[:8]}"
        return {"table": table, "root": scratch_path(spark, table)}

    batch, stream = target("batch"), target("stream")
    run_job(spark, ORDER_LINE_LOAD, {**batch, "input": f"{base_dir}/topic_messages.parquet"})
    landed = scratch_path(spark, "landed-order-lines")
    for _ in land_slices(read_table(spark, base_dir, "topic_messages"), "broker_ts", landed):
        run_stream_job(spark, ORDER_LINE_LOAD, f"{stream['root']}-ckpt", {**stream, "input": landed})
    spark.catalog.refreshTable(stream["table"])
    columns = ["kafka_partition", "msg_offset", "name", "age", "city", "amount", "order_time", "shard"]
    rows = [spark.table(x["table"]).select(F.lit(mode).alias("run_mode"), *columns) for mode, x in (("batch", batch), ("stream", stream))]
    return rows[0].unionByName(rows[1])


_OBJ_CTE = "(SELECT *, CASE WHEN json_valid(raw_message) THEN raw_message END AS vj FROM topic_messages)"

STREAM_RAW_TOPIC_READ_SQL = "SELECT topic, raw_message FROM topic_messages"

STREAM_DROP_REDELIVERED_SQL = "SELECT DISTINCT * FROM topic_messages"

STREAM_ORDER_LINES_TYPED_SQL = """
WITH t AS (SELECT kafka_partition, msg_offset, string_split(raw_message, ';') AS p FROM topic_messages
           WHERE topic = 'order_lines' AND raw_message IS NOT NULL),
r AS (SELECT kafka_partition, msg_offset, [regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') for x in p] AS q FROM t)
SELECT kafka_partition, msg_offset, q[1] AS name,
  CASE WHEN regexp_full_match(q[2], '[+-]?\\d{1,10}') THEN TRY_CAST(q[2] AS INTEGER) END AS age,
  q[3] AS city,
  CASE WHEN regexp_full_match(q[4], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(q[4] AS DECIMAL(18,2)) END AS amount,
  CASE WHEN regexp_full_match(q[5], '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}') THEN TRY_CAST(q[5] AS TIMESTAMP) END AS order_ts
FROM r
"""

STREAM_HOURLY_EVENT_COUNTS_SQL = f"""
WITH e AS (
  SELECT CAST(json_extract_string(vj, '$.ts') AS TIMESTAMPTZ) AS ts, lower(trim(json_extract_string(vj, '$.type'))) AS event_type,
    CASE WHEN json_type(vj, '$.amount') IN ('DOUBLE','UBIGINT','BIGINT') THEN CAST(json_extract(vj, '$.amount') AS DOUBLE) END AS amount
  FROM {_OBJ_CTE} WHERE topic = 'app_events' AND json_type(vj) = 'OBJECT'
    AND regexp_full_match(json_extract_string(vj, '$.ts'), '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})')
)
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, event_type,
  count(*) AS events, sum(amount) AS amount_sum
FROM e GROUP BY 1, 2, 3
"""

STREAM_RUNNING_COUNTS_SQL = f"""
SELECT msg_key, count(*) AS messages,
  count(*) FILTER (WHERE topic IN ('app_events', 'profile_docs') AND vj IS NULL) AS bad_payloads,
  max(broker_ts) AS last_broker_ts
FROM {_OBJ_CTE} GROUP BY msg_key
"""

STREAM_USER_SESSIONS_SQL = f"""
WITH e AS (
  SELECT msg_key, CAST(json_extract_string(vj, '$.ts') AS TIMESTAMPTZ) AS ts FROM {_OBJ_CTE}
  WHERE topic = 'app_events' AND msg_key IS NOT NULL AND json_type(vj) = 'OBJECT'
    AND regexp_full_match(json_extract_string(vj, '$.ts'), '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})')
), s AS (SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true) AS starts FROM e WINDOW w AS (PARTITION BY msg_key ORDER BY ts)
), n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY msg_key ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM s)
SELECT msg_key, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS events FROM n GROUP BY msg_key, session
"""

STREAM_PURCHASE_PATHS_SQL = f"""
WITH m AS (
  SELECT DISTINCT kafka_partition, msg_offset, msg_key, broker_ts,
    CASE WHEN json_type(vj) = 'OBJECT' THEN lower(trim(json_extract_string(vj, '$.type'))) END AS kind
  FROM {_OBJ_CTE} WHERE topic = 'app_events' AND msg_key IS NOT NULL
), s AS (SELECT *, coalesce(broker_ts - lag(broker_ts) OVER w > INTERVAL 86400 SECOND, true) OR coalesce(lag(kind) OVER w = 'purchase', false) AS starts
  FROM m WINDOW w AS (PARTITION BY msg_key ORDER BY broker_ts, kafka_partition, msg_offset)
), n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY msg_key ORDER BY broker_ts, kafka_partition, msg_offset) AS part FROM s)
SELECT max(kafka_partition) FILTER (kind = 'purchase') AS kafka_partition, max(msg_offset) FILTER (kind = 'purchase') AS msg_offset, msg_key,
  max(broker_ts) FILTER (kind = 'purchase') AS purchased_at, count(*) FILTER (kind IN ('view', 'click')) AS touches,
  min(broker_ts) FILTER (kind IN ('view', 'click')) AS first_touch_at
FROM n GROUP BY msg_key, part HAVING bool_or(kind = 'purchase')
"""

ORDER_LINES_LOAD_SQL = r"""
WITH t AS (SELECT DISTINCT kafka_partition, msg_offset, string_split(raw_message, ';') AS p FROM topic_messages
           WHERE topic = 'order_lines' AND raw_message IS NOT NULL),
r AS (SELECT kafka_partition, msg_offset, coalesce(p[1], '') AS name,
  coalesce(CASE WHEN regexp_full_match(p[2], '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(p[2]) AS INTEGER) END, 0) AS age, p[3] AS city,
  coalesce(CASE WHEN regexp_full_match(p[4], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(p[4]) AS DOUBLE) END, 0) AS amount,
  CASE WHEN len(p) >= 5 THEN array_to_string(p[5:], ';') ELSE '' END AS order_time, [1, 2, 2, 3][msg_offset % 4 + 1] AS shard FROM t)
SELECT m.run_mode, r.* FROM r, (VALUES ('batch'), ('stream')) AS m(run_mode)
"""
