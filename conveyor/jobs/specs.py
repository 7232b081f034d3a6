"""Jobs declared as specifications, SQL scripts and user-registered functions over the tables."""

from __future__ import annotations

import logging
import re

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.functions.udfs import register_function, register_table_function
from conveyor.operators.sql_functions import register_replace_function, register_split_function
from conveyor.plans.job import run_job
from conveyor.session import scratch_path
from conveyor.sinks.loads import read_loads
from conveyor.sources.tables import read_table


def _table_step(base_dir: str, table: str, name: str) -> dict:
    return {"plugin": "parquet", "path": f"{base_dir.rstrip('/')}/{table}.parquet", "result_table_name": name}


def city_day_orders_by_variables(spark: SparkSession, base_dir: str, city: str | None = "shanghai", date: str | None = "20240305") -> DataFrame:
    """One job run for a city and a day given at submit time; ``${city}`` and ``${date}`` fill its SQL.

    A variable without a value stays as the text ``${name}`` and so matches nothing.
    """
    spec = {
        "source": [_table_step(base_dir, "shop_orders", "orders")],
        "transform": [{
            "plugin": "sql",
            "sql": "SELECT order_id, user_id, amount FROM orders WHERE ship_city = '${city}' AND bi_dt = '${date}'",
            "result_table_name": "city_day_orders",
        }],
        "sink": [{"plugin": "memory", "name": "city_day_orders_out"}],
    }
    variables = {k: v for k, v in {"city": city, "date": date}.items() if v is not None}
    return run_job(spark, spec, variables).last


def split_statements(script: str) -> list[str]:
    """Split a SQL script into statements at lines that end with a semicolon."""
    out, buf = [], []
    for line in script.splitlines():
        buf.append(line)
        if line.rstrip().endswith(";"):
            stmt = "\n".join(buf).strip().rstrip(";").strip()
            if stmt:
                out.append(stmt)
            buf = []
    rest = "\n".join(buf).strip()
    if rest:
        out.append(rest)
    return out


def run_sql_script(spark: SparkSession, script: str) -> list[str]:
    """Run a SQL job: SET statements and DDL first, in order, then every INSERT.

    Returns the INSERT statements that ran.  Spark runs each INSERT as its own
    write; all of them start only after every setting and table is in place.
    """
    inserts = []
    for stmt in split_statements(script):
        head = stmt.lstrip().split(None, 1)[0].upper()
        if head == "INSERT":
            inserts.append(stmt)
        else:
            spark.sql(stmt)
    for stmt in inserts:
        spark.sql(stmt)
    return inserts


def sql_script_multi_insert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """A SQL script job: settings, source and sink tables, and two INSERT ... SELECT statements."""
    root = out_dir or scratch_path(spark, "sql-script")
    suffix = re.sub(r"[^0-9a-z]", "", root[-12:].lower())
    daily, city = f"daily_{suffix}", f"city_users_{suffix}"
    script = f"""
SET spark.sql.shuffle.partitions = {spark.conf.get('spark.sql.shuffle.partitions')};
CREATE OR REPLACE TEMPORARY VIEW orders USING parquet OPTIONS (path '{base_dir}/shop_orders.parquet');
CREATE OR REPLACE TEMPORARY VIEW users USING parquet OPTIONS (path '{base_dir}/user_accounts.parquet');
CREATE TABLE {daily} (bi_dt STRING, n BIGINT, total DECIMAL(28,2)) USING parquet LOCATION '{root}/daily';
CREATE TABLE {city} (city STRING, n BIGINT) USING parquet LOCATION '{root}/city_users';
INSERT INTO {daily}
SELECT bi_dt, count(*), sum(amount) FROM orders GROUP BY bi_dt;
INSERT INTO {city}
SELECT lower(trim(city)), count(*) FROM users WHERE city IS NOT NULL GROUP BY lower(trim(city));
"""
    run_sql_script(spark, script)
    d = spark.table(daily).select(F.lit("daily").alias("target"), F.col("bi_dt").alias("key1"), "n", "total")
    c = spark.table(city).select(F.lit("city_users").alias("target"), F.col("city").alias("key1"), "n", F.lit(None).cast("decimal(28,2)").alias("total"))
    return d.unionByName(c)


def orders_fan_out_named_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Branch through named tables to two sinks: paid orders and per-user totals (shared input persisted)."""
    root = out_dir or scratch_path(spark, "fan-out")
    spec = {
        "source": [_table_step(base_dir, "shop_orders", "orders")],
        "transform": [
            {"plugin": "sql", "result_table_name": "paid",
             "sql": "SELECT * FROM orders WHERE lower(trim(status)) = 'paid'"},
            {"plugin": "sql", "result_table_name": "totals",
             "sql": "SELECT user_id, count(*) AS n, sum(amount) AS total FROM paid GROUP BY user_id"},
        ],
        "sink": [
            {"plugin": "file", "source_table_name": "paid", "path": f"{root}/paid", "format": "parquet"},
            {"plugin": "file", "source_table_name": "totals", "path": f"{root}/totals", "format": "parquet"},
        ],
    }
    run_job(spark, spec)
    paid = spark.read.parquet(f"{root}/paid").select(
        F.lit("paid").alias("sink"), F.col("order_id").alias("id"), F.lit(1).cast("bigint").alias("n"), F.col("amount").cast("decimal(28,2)").alias("total")
    )
    totals = spark.read.parquet(f"{root}/totals").select(
        F.lit("totals").alias("sink"), F.col("user_id").cast("string").alias("id"), "n", F.col("total").cast("decimal(28,2)").alias("total")
    )
    return paid.unionByName(totals)


def configured_steps_as_sql_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Configured replace and split steps registered as SQL functions and used in a SQL step."""
    register_replace_function(spark, "replace_text", "PAID", "paid")
    register_split_function(spark, "split_fields", ["a", "b"], " ")
    spark.read.parquet(f"{base_dir}/shop_orders.parquet").createOrReplaceTempView("orders_fn")
    return spark.sql("SELECT order_id, replace_text(status) AS status_fixed, split_fields(user_name).a AS first_word FROM orders_fn")


def user_scalar_function(spark: SparkSession, base_dir: str, path: str = "conveyor.functions.library:normalize_city") -> DataFrame:
    """A user scalar function registered by import path and called from SQL over user accounts."""
    register_function(spark, "normalize_city", path)
    spark.read.parquet(f"{base_dir}/user_accounts.parquet").createOrReplaceTempView("users_fn")
    return spark.sql("SELECT user_id, city, normalize_city(city) AS city_norm FROM users_fn")


def user_aggregate_function(spark: SparkSession, base_dir: str, path: str = "conveyor.functions.library:sum_of_squares", salts: int = 16) -> DataFrame:
    """A user aggregate registered by import path, used in grouped SQL over orders.

    A grouped pandas aggregate sees a whole group in one task, so the
    associative aggregate first runs per (user, salt) and the partial results
    are added per user: a user with a third of all orders still spreads over
    ``salts`` tasks.
    """
    register_function(spark, "sum_of_squares", path)
    spark.read.parquet(f"{base_dir}/shop_orders.parquet").createOrReplaceTempView("orders_agg")
    return spark.sql(
        f"""
        SELECT user_id, sum(part) AS amount_sq_sum
        FROM (SELECT user_id, pmod(xxhash64(order_id), {salts}) AS salt, sum_of_squares(CAST(amount AS DOUBLE)) AS part
              FROM orders_agg GROUP BY user_id, pmod(xxhash64(order_id), {salts}))
        GROUP BY user_id
        """
    )


def user_table_function(spark: SparkSession, base_dir: str, path: str = "conveyor.functions.table_functions:OrderItems") -> DataFrame:
    """A user table function expanding each order into one row per item, used laterally in SQL."""
    register_table_function(spark, "order_items", path)
    spark.read.parquet(f"{base_dir}/shop_orders.parquet").createOrReplaceTempView("orders_tf")
    return spark.sql("SELECT o.bi_dt, t.order_id, t.pos, t.item FROM orders_tf o, LATERAL order_items(o.order_id, o.items) t")


def user_custom_step(spark: SparkSession, base_dir: str, plugin: str = "conveyor.functions.library:flag_large_orders") -> DataFrame:
    """A job whose transform is a user-written step found by import path."""
    spec = {
        "source": [_table_step(base_dir, "shop_orders", "orders")],
        "transform": [{"plugin": plugin, "threshold": 500}],
        "sink": [{"plugin": "memory", "name": "flagged_orders"}],
    }
    return run_job(spark, spec).last.select("order_id", "user_id", "amount", "is_large")


#: Reads orders with one data source written in Python, found by its name, and loads them with another, found by import path.
ORDER_LOAD = {
    "source": [{"plugin": "Row_Ranges", "path": "${input}"}],
    "transform": [
        {"plugin": "filter", "condition": "${days}"},
        {"plugin": "select", "expressions": ["order_id", "user_id", "order_time", "amount", "items"]},
    ],
    "sink": [{"plugin": "conveyor.sinks.loads:WholeLoads", "path": "${target}"}],
}


def custom_store_load_all_or_nothing(spark: SparkSession, base_dir: str, day: str = "20240316") -> DataFrame:
    """What a store holds after a load of orders, after one that failed, and after that one's repetition.

    The second load brings the orders from ``day`` on.  At first it is allowed no
    rows, so the store refuses it when all have been written.
    """
    source, target = f"{base_dir.rstrip('/')}/shop_orders.parquet", scratch_path(spark, "whole-loads")
    schema = read_table(spark, base_dir, "shop_orders").select("order_id", "user_id", "order_time", "amount", "items").schema

    def load(days: str, **limits) -> None:
        sink = {**ORDER_LOAD["sink"][0], **limits}
        run_job(spark, {**ORDER_LOAD, "sink": [sink]}, {"input": source, "target": target, "days": days})

    def held(state: str) -> DataFrame:
        return read_loads(spark, target, schema).select(F.lit(state).alias("state"), "*")

    load(f"bi_dt < '{day}'")
    states = [held("first")]
    try:
        load(f"bi_dt >= '{day}'", most_rows=0)
    except PySparkException as error:
        logging.getLogger(__name__).warning("load refused: %s", error)
    states.append(held("failed"))
    load(f"bi_dt >= '{day}'")
    states.append(held("repeated"))
    return states[0].union(states[1]).union(states[2])


# Reference SQL (DuckDB) for the jobs above.
CUSTOM_STORE_LOAD_SQL = """
SELECT s.state, order_id, user_id, order_time, amount, items
FROM shop_orders JOIN (VALUES ('first'), ('failed'), ('repeated')) AS s(state) ON s.state = 'repeated' OR bi_dt < '20240316'
"""

CITY_DAY_ORDERS_SQL = "SELECT order_id, user_id, amount FROM shop_orders WHERE ship_city = 'shanghai' AND bi_dt = '20240305'"

SQL_SCRIPT_MULTI_INSERT_SQL = """
SELECT 'daily' AS target, bi_dt AS key1, count(*) AS n, sum(amount) AS total FROM shop_orders GROUP BY bi_dt
UNION ALL
SELECT 'city_users', lower(trim(city)), count(*), NULL FROM user_accounts WHERE city IS NOT NULL GROUP BY lower(trim(city))
"""

ORDERS_FAN_OUT_SQL = """
WITH paid AS (SELECT * FROM shop_orders WHERE lower(trim(status)) = 'paid')
SELECT 'paid' AS sink, order_id AS id, 1 AS n, amount AS total FROM paid
UNION ALL
SELECT 'totals', CAST(user_id AS VARCHAR), count(*), sum(amount) FROM paid GROUP BY user_id
"""

CONFIGURED_STEPS_SQL = """
SELECT order_id, replace(status, 'PAID', 'paid') AS status_fixed,
  CASE WHEN user_name IS NULL THEN NULL
       ELSE coalesce(regexp_replace(string_split_regex(user_name, ' ')[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') END AS first_word
FROM shop_orders
"""

USER_TABLE_FUNCTION_SQL = """
SELECT bi_dt, order_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS pos, unnest(items) AS item FROM shop_orders
"""
