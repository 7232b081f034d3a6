"""Active users of any span of days, from one stored summary a day.

A summary is a sketch of the day's users.  Sketches can be united, so the users of a
week or a month come from seven or thirty rows, and a new day is added without reading old messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.session import scratch_path
from conveyor.sources.tables import read_table

#: Sketches of 2**12 registers: estimates are within 5 % of the exact count in 99 of 100 cases.
REGISTERS = 12
SPANS = (1, 7, 30)


def store_days(messages: DataFrame, path: str, user: str = "msg_key", at: str = "broker_ts") -> None:
    """Add the summary of each day of the messages to the store; a day that is there already gains the new users."""
    days = messages.where(F.col(user).isNotNull()).groupBy(F.to_date(at).alias("day")).agg(F.hll_sketch_agg(user, REGISTERS).alias("users"))
    days.coalesce(1).write.mode("append").parquet(path)


def active_users(days: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """For each stored day, about how many users there were in the spans of days that end with it: ``users_<n>``."""
    longest = max(spans)
    seen = days.select("day").distinct()
    ahead = F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("ago")
    near = days.select("day", "users", ahead).select(F.date_add("day", F.col("ago")).alias("day"), "ago", "users")
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < span, F.col("users")))).alias(f"users_{span}") for span in spans]
    return near.join(seen, "day", "left_semi").groupBy("day").agg(*counts)


def active_users_day_week_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users for every day with messages.

    The newest day arrives by a load of its own, as it would every night.
    """
    messages, path = read_table(spark, base_dir, "topic_messages").select("msg_key", "broker_ts"), scratch_path(spark, "daily-users")
    newest = messages.agg(F.date_trunc("day", F.max("broker_ts"))).first()[0]
    parts = [messages] if newest is None else [messages.where(F.col("broker_ts") < newest), messages.where(F.col("broker_ts") >= newest)]
    for part in parts:
        store_days(part, path)
    return active_users(spark.read.parquet(path))
