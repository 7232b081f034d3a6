"""Orders as a star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.session import scratch_path
from conveyor.sinks.star import load_star
from conveyor.sources.tables import read_table

DIMENSIONS = {"customer": "user_id", "city": "ship_city", "status": "status"}


def orders_star_schema_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all days of orders but the last into a star schema, then the last one on top; the fact table."""
    texts = {c: F.lower(F.trim(c)) for c in ("ship_city", "status")}
    orders = read_table(spark, base_dir, "shop_orders").select("order_id", "user_id", "ship_city", "status", "bi_dt", "qty", "amount").withColumns(texts)
    root = scratch_path(spark, "star")
    last = orders.agg(F.max("bi_dt")).first()[0]
    for load in (orders.where(F.col("bi_dt") < last), orders.where(F.col("bi_dt") == last)):
        load_star(load, DIMENSIONS, "bi_dt", ["order_id", "qty", "amount"], root)
    facts = spark.read.schema("order_id string, customer_key bigint, city_key bigint, status_key bigint, qty int, amount decimal(18,2), bi_dt string").parquet(f"{root}/facts")
    return facts.select("order_id", "bi_dt", "customer_key", "city_key", "status_key", "qty", "amount")


ORDERS_STAR_SCHEMA_SQL = """
WITH o AS (SELECT order_id, bi_dt, user_id, lower(trim(ship_city, ' ')) AS city, lower(trim(status, ' ')) AS status, qty, amount FROM shop_orders),
customer AS (SELECT user_id, row_number() OVER (ORDER BY min(bi_dt), user_id) AS key FROM o WHERE user_id IS NOT NULL GROUP BY user_id),
cities AS (SELECT city, row_number() OVER (ORDER BY min(bi_dt), city) AS key FROM o WHERE city IS NOT NULL GROUP BY city),
statuses AS (SELECT status, row_number() OVER (ORDER BY min(bi_dt), status) AS key FROM o WHERE status IS NOT NULL GROUP BY status)
SELECT order_id, bi_dt, coalesce(c.key, 0) AS customer_key, coalesce(t.key, 0) AS city_key, coalesce(s.key, 0) AS status_key, qty, amount
FROM o LEFT JOIN customer c USING (user_id) LEFT JOIN cities t USING (city) LEFT JOIN statuses s USING (status)
"""
