"""Jobs over time-series metric points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.functions.times import parse_auto_time
from conveyor.operators.shaping import to_line_points
from conveyor.session import scratch_path
from conveyor.sources.tables import read_table


def _points(spark, base_dir):
    return read_table(spark, base_dir, "metric_points")


def metrics_hourly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly points, average, maximum and unhealthy count per measurement and host."""
    p = _points(spark, base_dir)
    return p.groupBy("measurement", "host", F.date_trunc("hour", F.timestamp_millis("ts_ms")).alias("hour")).agg(
        F.count(F.lit(1)).alias("points"), F.avg("value").alias("avg_value"), F.max("value").alias("max_value"),
        F.count(F.when(F.col("healthy") == F.lit(False), 1)).alias("unhealthy"),
    )


def metrics_to_druid_rows(spark: SparkSession, base_dir: str, fallback: str = "2024-03-01T00:00:00Z") -> DataFrame:
    """Segment-store rows: text time parsed (ISO or epoch ms) with a fallback, minute precision, hour segments."""
    p = _points(spark, base_dir)
    ts = F.date_trunc("minute", F.coalesce(parse_auto_time("time_text"), F.to_timestamp(F.lit(fallback))))
    rows = p.select(ts.alias("ts"), "measurement", "host", "region", "value", F.date_trunc("hour", ts).alias("segment"))
    path = scratch_path(spark, "metric-segments")
    write_segments(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select("ts", "segment", "measurement", "host", "region", "value")


def write_segments(rows: DataFrame, path: str) -> None:
    """Write segment rows with one output folder per hour segment."""
    rows.write.mode("error").partitionBy("segment").parquet(path)


def metrics_to_line_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time-series points by position: epoch ms, tags (host, region), fields (value, healthy)."""
    p = _points(spark, base_dir)
    return to_line_points(p, "ts_ms", ["host", "region"], ["value", "healthy"], "measurement")


def _epoch_ms(bound) -> int:
    """An instant given as epoch ms, an ISO-8601 text (UTC when no zone) or a datetime, as epoch ms."""
    import datetime as dt

    if isinstance(bound, int):
        return bound
    if isinstance(bound, str):
        bound = dt.datetime.fromisoformat(bound.replace("Z", "+00:00"))
    if bound.tzinfo is None:
        bound = bound.replace(tzinfo=dt.timezone.utc)
    return int(bound.timestamp() * 1000)


def metric_time_slice_read(spark: SparkSession, base_dir: str, measurement: str = "cpu", start=None, end=None, fields=("host", "region", "value")) -> DataFrame:
    """Chosen fields of one measurement for ``start <= time < end`` (either bound optional), typed.

    The measurement and time predicates are pushed into the Parquet scan.
    """
    p = _points(spark, base_dir).where(F.col("measurement") == measurement)
    if start is not None:
        p = p.where(F.col("ts_ms") >= _epoch_ms(start))
    if end is not None:
        p = p.where(F.col("ts_ms") < _epoch_ms(end))
    types = {"host": "string", "region": "string", "value": "double"}
    return p.select(F.timestamp_millis("ts_ms").alias("time"), *[F.col(f).cast(types.get(f, "string")).alias(f) for f in fields])


# Reference SQL (DuckDB) for the metric jobs.
METRICS_HOURLY_ROLLUP_SQL = """
SELECT measurement, host, date_trunc('hour', make_timestamp(ts_ms * 1000)) AS hour, count(*) AS points,
  avg(value) AS avg_value, max(value) AS max_value, count(*) FILTER (WHERE healthy = false) AS unhealthy
FROM metric_points GROUP BY 1, 2, 3
"""

METRIC_TIME_SLICE_SQL = """
SELECT make_timestamp(ts_ms * 1000) AS time, host, region, value FROM metric_points WHERE measurement = 'cpu'
"""

METRICS_TO_DRUID_ROWS_SQL = """
WITH t AS (
  SELECT *, CASE
    WHEN regexp_full_match(time_text, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})?')
      THEN TRY_CAST(CAST(replace(time_text, 'T', ' ') AS TIMESTAMPTZ) AS TIMESTAMP)
    WHEN regexp_full_match(time_text, '\\d{1,14}') THEN make_timestamp(CAST(time_text AS BIGINT) * 1000)
  END AS parsed FROM metric_points
)
SELECT date_trunc('minute', coalesce(parsed, TIMESTAMP '2024-03-01 00:00:00')) AS ts,
  date_trunc('hour', coalesce(parsed, TIMESTAMP '2024-03-01 00:00:00')) AS segment, measurement, host, region, value
FROM t
"""
