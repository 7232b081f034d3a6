"""Message sinks: rows as keyless JSON (or text) messages for a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DeliveryError(ValueError):
    """A delivery guarantee was requested that the sink cannot give."""


def to_messages(df: DataFrame, format: str = "json", semantic: str = "at_least_once") -> DataFrame:
    """``(msg_key, value)`` rows: one keyless message per row.

    ``json`` serialises every column (NULL columns left out, dates as
    yyyy-MM-dd, timestamps as ISO-8601); ``text`` requires a one-column table.
    Spark's Kafka sink and ``foreachBatch`` are at-least-once, so an
    exactly-once request is refused rather than silently weakened.
    """
    if semantic.lower().replace("-", "_") == "exactly_once":
        raise DeliveryError("exactly-once delivery is not supported; use at_least_once with idempotent consumers")
    if format == "text":
        if len(df.columns) != 1:
            raise ValueError("text messages need a table with exactly one column")
        value = F.col(df.columns[0]).cast("string")
    else:
        value = F.to_json(F.struct(*df.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd"})
    return df.select(F.lit(None).cast("string").alias("msg_key"), value.alias("value"))


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, options: dict | None = None) -> None:
    """Hand messages to Spark's Kafka sink (needs the Kafka connector on the classpath)."""
    from conveyor.sinks.connectors import write_format

    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **(options or {})}
    write_format(messages.select("value"), "kafka", None, "append", opts)
