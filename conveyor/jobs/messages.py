"""Jobs that store the messages of all topics, or describe what is in them."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conveyor.functions.json import is_json_object
from conveyor.session import scratch_path
from conveyor.sinks.cells import load_cells, numbered_cells
from conveyor.sources.tables import read_table

MESSAGE = ["topic", "kafka_partition", "msg_offset"]


def user_messages_bulk_load(spark: SparkSession, base_dir: str, most_cells: int = 100_000) -> DataFrame:
    """Load all messages into a wide-column store, one row for each user; its cells with their place in the stored files."""
    messages = read_table(spark, base_dir, "topic_messages").where("msg_key is not null and raw_message is not null")
    cells = messages.dropDuplicates(MESSAGE).select(F.col("msg_key").alias("row_key"), F.concat_ws("/", *MESSAGE).alias("qualifier"), F.col("raw_message").alias("value"))
    table = f"user_messages_{uuid.uuid4().hex[:8]}"
    load_cells(cells, table, scratch_path(spark, table), "overwrite", most_cells)
    return numbered_cells(spark, table).select("file_no", "position", "row_key", "qualifier", "value")


def event_day_figures_as_published(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and users of each event day, as known at the end of every day on which more of its messages arrived.

    A user counts from the first day on which one of their messages arrived, so
    earlier figures need no second look at the messages.
    """
    messages = read_table(spark, base_dir, "topic_messages").where((F.col("topic") == "app_events") & is_json_object("raw_message"))
    ts = F.from_json("raw_message", "ts string")["ts"]
    valid = F.when(ts.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"), F.to_date(F.try_to_timestamp(F.substring(ts, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))))
    once = messages.dropDuplicates(["kafka_partition", "msg_offset"]).select(valid.alias("event_day"), F.to_date("broker_ts").alias("report_day"), "msg_key").where("event_day is not null")
    by_user = once.groupBy("event_day", "report_day", "msg_key").agg(F.count("*").alias("events"))
    first = F.min("report_day").over(Window.partitionBy("event_day", "msg_key"))  # a row for each report day at most
    new = by_user.withColumn("new", ((F.col("report_day") == first) & F.col("msg_key").isNotNull()).cast("int"))
    daily = new.groupBy("event_day", "report_day").agg(F.sum("events").alias("events"), F.sum("new").alias("users"))
    so_far = Window.partitionBy("event_day").orderBy("report_day")
    return daily.select("event_day", "report_day", F.sum("events").over(so_far).alias("events"), F.sum("users").over(so_far).alias("users"))


NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def json_fields(text: str) -> set[tuple[str, str]]:
    """The distinct pairs (path, type) in a JSON object, without the object itself."""
    found, left = set(), [(None, json.loads(text, parse_int=float))]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            inner = [(key if path is None else f"{path}.{key}", x) for key, x in value.items()]
        else:
            inner = [(f"{path}[]", x) for x in value]
        for name, x in inner:
            found.add((name, NAMES.get(type(x), "number")))
            if isinstance(x, (dict, list)):
                left.append((name, x))
    return found


def json_field_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field and type in the JSON messages of each topic: in how many messages, and when first and last."""

    @F.arrow_udf("array<struct<path: string, type: string>>")
    def fields(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))
        for batch in texts:
            rows = [[{"path": p.encode("utf-8", "replace").decode(), "type": t} for p, t in json_fields(text)] for text in batch.to_pylist()]
            yield pa.array(rows, kind)

    messages = read_table(spark, base_dir, "topic_messages").where(is_json_object("raw_message")).dropDuplicates(MESSAGE)
    found = messages.select("topic", "broker_ts", F.explode(F.array_distinct(fields("raw_message"))).alias("field"))
    seen = [F.count("*").alias("messages"), F.min("broker_ts").alias("first_seen"), F.max("broker_ts").alias("last_seen")]
    return found.groupBy("topic", "field.path", "field.type").agg(*seen)


EVENT_DAY_FIGURES_SQL = r"""
WITH m AS (
  SELECT DISTINCT kafka_partition, msg_offset, msg_key, CAST(broker_ts AS DATE) AS report_day, json_extract_string(vj, '$.ts') AS ts
  FROM (SELECT *, CASE WHEN json_valid(raw_message) THEN raw_message END AS vj FROM topic_messages) WHERE topic = 'app_events' AND json_type(vj) = 'OBJECT'
), e AS (SELECT *, CAST(try_cast(ts[:19] AS TIMESTAMP) AS DATE) AS event_day FROM m WHERE regexp_full_match(ts, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z'))
SELECT d.event_day, d.report_day, count(*) AS events, count(DISTINCT e.msg_key) AS users
FROM (SELECT DISTINCT event_day, report_day FROM e WHERE event_day IS NOT NULL) d JOIN e ON e.event_day = d.event_day AND e.report_day <= d.report_day
GROUP BY ALL
"""
