"""Reports that merge several stores in one pass.

Each source is reduced to few columns and, where it may repeat rows, to one row for each;
then all are stacked and aggregated once.  A chain of joins would shuffle the
growing result again for every source, and hold a busy user in one task each time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.functions.text import java_trim
from conveyor.jobs.events import app_events, parse_once
from conveyor.sources.tables import read_table


def merge_sources(sources: list[DataFrame], keys: list[str], values: dict[str, Column]) -> DataFrame:
    """One row for each key of any source; ``values`` aggregate the stacked rows, where columns a source lacks are null."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    return stacked.groupBy(*keys).agg(*(value.alias(name) for name, value in values.items()))


def _total(column: str, kind: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind)


def user_profile_from_all_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row for each user: name, country, tier, orders, spending and events."""
    users = read_table(spark, base_dir, "user_accounts").select("user_id", F.regexp_replace("user_name", r"^\s+|\s+\z", "").alias("user_name"), F.lit(True).alias("known"))
    orders = read_table(spark, base_dir, "shop_orders").select("user_id", "amount", F.lit(1).alias("order"))
    events = app_events(spark, base_dir).select("kafka_partition", "msg_offset", "uid").distinct().select(F.col("uid").alias("user_id"), F.lit(1).alias("event"))
    profiles = parse_once(read_table(spark, base_dir, "topic_messages").where("topic = 'profile_docs'"), "raw_message", "uid bigint, addrs struct<country: string>")
    profiles = profiles.select(F.col("uid").alias("user_id"), F.struct("broker_ts", "kafka_partition", "msg_offset", "addrs.country").alias("profile"))
    tiers = read_table(spark, base_dir, "kv_entries").where("data_type = 'HASH' and db_num = 0 and field = 'tier' and raw_key like 'profile:%'")
    user = F.regexp_extract("raw_key", r"^profile:(0|-?[1-9][0-9]*)\z", 1).try_cast("bigint")
    tiers = tiers.select(user.alias("user_id"), F.col("raw_message").alias("tier"))
    values = {
        "user_name": F.max("user_name"),
        "country": F.max("profile")["country"],
        "tier": F.max("tier"),
        "orders": _total("order", "bigint"),
        "spent": _total("amount", "decimal(28,2)"),
        "events": _total("event", "bigint"),
        "known": F.max("known"),
    }
    return merge_sources([users, orders, events, profiles, tiers], ["user_id"], values).where("known").drop("known")


def city_day_activity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, revenue, app events, requests and failed requests of each city and day."""
    city = lambda c: F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+\z", ""))
    orders = read_table(spark, base_dir, "shop_orders").select(F.to_date("order_time").alias("day"), city("ship_city").alias("city"), F.lit(1).alias("order"), "amount")
    events = app_events(spark, base_dir).select("kafka_partition", "msg_offset", "ts", "city").dropDuplicates(["kafka_partition", "msg_offset"])
    events = events.select(F.to_date(F.col("ts").try_cast("timestamp")).alias("day"), city("city").alias("city"), F.lit(1).alias("event"))
    lines = read_table(spark, base_dir, "log_lines").groupBy("file_path", "line_no").agg(F.max_by("raw_message", "landed_at").alias("line"))
    fields = F.transform(F.split("line", ","), lambda x: java_trim(x))
    lines = lines.select(fields.alias("f")).where(F.size("f") >= 7)
    at = F.when(F.col("f")[0].rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), F.try_to_timestamp(F.col("f")[0], F.lit("yyyy-MM-dd HH:mm:ss")))
    status = F.when(F.col("f")[4].rlike(r"^\d{1,9}(\.\d+)?\z"), F.col("f")[4].try_cast("double"))
    requests = lines.select(F.to_date(at).alias("day"), city(F.col("f")[1]).alias("city"), F.lit(1).alias("request"), F.when(status.between(500, 599), 1).alias("failure"))
    values = {"orders": _total("order", "bigint"), "revenue": _total("amount", "decimal(28,2)"), "events": _total("event", "bigint"),
              "requests": _total("request", "bigint"), "failed": _total("failure", "bigint")}
    return merge_sources([x.where("day is not null and city <> ''") for x in (orders, events, requests)], ["day", "city"], values)


USER_PROFILE_SQL = r"""
WITH messages AS (
    SELECT DISTINCT topic, broker_ts, kafka_partition, msg_offset, json(raw_message) AS doc
    FROM topic_messages WHERE json_valid(raw_message) AND json_type(raw_message) = 'OBJECT'
), profiles AS (
    SELECT (doc->>'uid')::BIGINT AS user_id, arg_max(struct_pack(c := doc->'addrs'->>'country'), (broker_ts, kafka_partition, msg_offset)).c AS country
    FROM messages WHERE topic = 'profile_docs' GROUP BY 1
), events AS (
    SELECT (doc->>'uid')::BIGINT AS user_id, count(*) AS events FROM messages WHERE topic = 'app_events' GROUP BY 1
), tiers AS (
    SELECT raw_key, max(raw_message) AS tier FROM kv_entries WHERE data_type = 'HASH' AND db_num = 0 AND field = 'tier' GROUP BY 1
), orders AS (
    SELECT user_id, count(*) AS orders, coalesce(sum(amount), 0) AS spent FROM shop_orders GROUP BY 1
)
SELECT u.user_id, trim(u.user_name) AS user_name, country, tier, coalesce(orders, 0) AS orders, coalesce(spent, 0) AS spent, coalesce(events, 0) AS events
FROM user_accounts u LEFT JOIN profiles USING (user_id) LEFT JOIN events USING (user_id) LEFT JOIN orders USING (user_id)
LEFT JOIN tiers ON raw_key = 'profile:' || u.user_id
"""

CITY_DAY_ACTIVITY_SQL = r"""
WITH orders AS (
    SELECT order_time::DATE AS day, lower(trim(ship_city)) AS city, 1 AS o, amount, 0 AS e, 0 AS r, 0 AS f FROM shop_orders
), messages AS (
    SELECT DISTINCT kafka_partition, msg_offset, raw_message FROM topic_messages
    WHERE topic = 'app_events' AND json_valid(raw_message) AND json_type(raw_message) = 'OBJECT'
), events AS (
    SELECT try_cast(raw_message->>'ts' AS TIMESTAMP)::DATE, lower(trim(raw_message->>'city')), 0, NULL, 1, 0, 0 FROM messages
), lines AS (
    SELECT list_transform(string_split(arg_max(raw_message, landed_at), ','), lambda x: trim(x, E' \t\r')) AS p FROM log_lines GROUP BY file_path, line_no
), requests AS (
    SELECT try_strptime(p[1], '%Y-%m-%d %H:%M:%S')::DATE, lower(p[2]), 0, NULL, 0, 1, (coalesce(try_cast(p[5] AS DOUBLE), 0) BETWEEN 500 AND 599)::INT FROM lines WHERE len(p) >= 7
)
SELECT day, city, sum(o)::BIGINT AS orders, coalesce(sum(amount), 0) AS revenue, sum(e)::BIGINT AS events, sum(r)::BIGINT AS requests, sum(f)::BIGINT AS failed
FROM (SELECT * FROM orders UNION ALL SELECT * FROM events UNION ALL SELECT * FROM requests) WHERE day IS NOT NULL AND city <> '' GROUP BY 1, 2
"""
