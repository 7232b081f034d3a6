"""Writes and reads through third-party Spark connectors (search, document, lakehouse, key-value stores).

The data shaping for each store lives in :mod:`conveyor.operators.shaping`;
these functions only hand the shaped table and its options to the connector's
data source.  When the connector is not on the classpath the call fails with
a clear :class:`ConnectorMissing` error naming the format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Data source names of the connectors each store is reached through.
FORMATS = {
    "elasticsearch": "org.elasticsearch.spark.sql",
    "mongodb": "mongodb",
    "hbase": "org.apache.hadoop.hbase.spark",
    "phoenix": "phoenix",
    "kudu": "kudu",
    "neo4j": "org.neo4j.spark.DataSource",
    "hudi": "hudi",
    "iceberg": "iceberg",
    "delta": "delta",
    "tidb": "tidb",
    "kafka": "kafka",
    "redis": "org.apache.spark.sql.redis",
}


class ConnectorMissing(RuntimeError):
    """The Spark connector for a store is not available in this session."""


def _format(name: str) -> str:
    return FORMATS.get(name.lower(), name)


def _wrap(exc: Exception, fmt: str) -> Exception:
    text = str(exc)
    if "DATA_SOURCE_NOT_FOUND" in text or "Failed to find data source" in text or "ClassNotFound" in text:
        return ConnectorMissing(f"the Spark connector for format {fmt!r} is not on the classpath")
    return exc


def read_format(spark: SparkSession, name: str, options: dict | None = None, path: str | None = None, schema=None) -> DataFrame:
    """Read through a connector; ``options`` are passed unchanged."""
    fmt = _format(name)
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path) if path else reader.load()
    except Exception as exc:
        raise _wrap(exc, fmt) from exc


def write_format(df: DataFrame, name: str, path: str | None = None, save_mode: str = "append", options: dict | None = None) -> None:
    """Write through a connector; ``options`` are passed unchanged."""
    fmt = _format(name)
    writer = df.write.format(fmt).mode(save_mode).options(**(options or {}))
    try:
        writer.save(path) if path else writer.save()
    except Exception as exc:
        raise _wrap(exc, fmt) from exc
