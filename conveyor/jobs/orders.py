"""Jobs over the shop order table: loads, layouts, sharding, reports and SQL analytics."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conveyor.functions.text import norm_lower, split_padded
from conveyor.operators.shaping import (
    TS_SECONDS,
    conform,
    encode_delimited,
    encode_json_strings,
    route_shards,
    to_cells,
)
from conveyor.operators.uuid import add_prefixed_uuid
from conveyor.operators.windows import sequence_neighbours
from conveyor.session import scratch_path
from conveyor.sinks.buckets import store_in_buckets
from conveyor.sinks.cells import load_cells
from conveyor.sinks.files import write_files
from conveyor.sources.files import read_files
from conveyor.sinks.stores import load_checked
from conveyor.sources.tables import read_table

ORDER_COLUMNS = [
    "order_id", "shard_key", "user_id", "user_name", "order_time", "bi_dt",
    "amount", "qty", "status", "items", "coupon", "ship_city",
]


def orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_orders")


# ---------------------------------------------------------------- file and table loads


def orders_to_partitioned_files(spark: SparkSession, base_dir: str, out_dir: str | None = None, save_mode: str = "error") -> DataFrame:
    """Copy orders into Parquet folders, one per ``bi_dt``, and read them back."""
    out = out_dir or scratch_path(spark, "orders-by-day")
    write_files(orders(spark, base_dir), out, "parquet", save_mode=save_mode, partition_by=["bi_dt"])
    back = read_files(spark, out, "parquet", options={"basePath": out})
    cols = [c for c in ORDER_COLUMNS if c != "bi_dt"]
    return back.select(*cols, F.col("bi_dt").cast("string").alias("bi_dt"))


ROUND_TRIP_SCHEMA = (
    "order_id string, user_id bigint, user_name string, order_time timestamp, "
    "amount decimal(18,2), qty int, status string, coupon string"
)


def orders_file_format_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write orders as Parquet, ORC, JSON lines and CSV, read each back with one declared schema."""
    cols = [c.split()[0] for c in ROUND_TRIP_SCHEMA.split(", ")]
    src = orders(spark, base_dir).select(*cols)
    root = out_dir or scratch_path(spark, "orders-formats")
    text_opts = {
        "csv": {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
        "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    }
    parts = []
    for fmt in ("parquet", "orc", "json", "csv"):
        path = f"{root}/{fmt}"
        write_files(src, path, fmt, save_mode="error", options=text_opts.get(fmt))
        back = read_files(spark, path, fmt, schema=ROUND_TRIP_SCHEMA, options=text_opts.get(fmt))
        parts.append(back.select(F.lit(fmt).alias("format"), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orders_time_stamped_output_path(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write to ``out/orders_${now}``, the template filled once per write, and read the folder back."""
    base = root or scratch_path(spark, "orders-stamped")
    resolved = write_files(orders(spark, base_dir).select("order_id", "user_id", "amount"), f"{base}/out/orders_${{now}}", "parquet")
    return read_files(spark, resolved, "parquet")


def orders_written_by_n_writers(spark: SparkSession, base_dir: str, parallelism: int = 8, out_dir: str | None = None) -> DataFrame:
    """Write with a set number of writer tasks (so at most that many files) and read back."""
    out = out_dir or scratch_path(spark, "orders-n-writers")
    write_files(orders(spark, base_dir).select("order_id", "user_id", "amount"), out, "parquet", parallelism=parallelism)
    return read_files(spark, out, "parquet")


def orders_catalog_table_save(spark: SparkSession, base_dir: str, table: str | None = None, save_mode: str = "overwrite") -> DataFrame:
    """Project orders through expressions and save a catalog table partitioned by ``bi_dt``."""
    from conveyor.sinks.catalog import save_table

    name = table or f"orders_saved_{scratch_path(spark, 'x')[-12:]}"
    projected = orders(spark, base_dir).selectExpr(
        "order_id", "user_id", "lower(regexp_replace(status, '^[\\\\x00-\\\\x20]+|[\\\\x00-\\\\x20]+$', '')) AS status_norm",
        "amount", "CAST(size(items) AS INT) AS items_n", "bi_dt",
    )
    save_table(projected, name, save_mode=save_mode, partition_by=["bi_dt"], path=scratch_path(spark, name))
    return spark.table(name).select("order_id", "user_id", "status_norm", "amount", "items_n", "bi_dt")


def orders_catalog_insert_overwrite_day(spark: SparkSession, base_dir: str, day: str | None = None, table: str | None = None) -> DataFrame:
    """Replace one day's partition of a catalog order table with INSERT OVERWRITE; other days stay."""
    from conveyor.sinks.catalog import insert_sql, save_table

    src = orders(spark, base_dir)
    name = table or f"orders_by_day_{scratch_path(spark, 'x')[-12:]}"
    save_table(src.select("order_id", "status", "amount", "bi_dt"), name, save_mode="overwrite", partition_by=["bi_dt"], path=scratch_path(spark, name))
    if day is None:
        day = src.agg(F.max("bi_dt")).first()[0]
    src.createOrReplaceTempView("__orders_source")
    insert_sql(
        spark,
        f"""INSERT OVERWRITE TABLE {name} PARTITION (bi_dt = :day)
            SELECT order_id, lower(regexp_replace(status, '^[\\\\x00-\\\\x20]+|[\\\\x00-\\\\x20]+$', '')) AS status, amount
            FROM __orders_source
            WHERE bi_dt = :day AND lower(regexp_replace(status, '^[\\\\x00-\\\\x20]+|[\\\\x00-\\\\x20]+$', '')) = 'paid'""",
        args={"day": day},
    )
    return spark.table(name).select("order_id", "status", "amount", "bi_dt")


def orders_table_format_write(spark: SparkSession, base_dir: str, save_mode: str = "append", format: str = "parquet", options: dict | None = None, path: str | None = None) -> DataFrame:
    """Append or overwrite orders into a table format, options passed through unchanged.

    The table starts with the orders before 20240315; the job writes the rest.
    Lakehouse formats (``iceberg``, ``hudi``, ``delta``) are used when their
    connector is on the classpath; the same call works for ``parquet``.
    """
    from conveyor.sinks.connectors import write_format

    src = orders(spark, base_dir).select("order_id", "user_id", "amount", "bi_dt")
    target = path or scratch_path(spark, "orders-table")
    write_format(src.where(F.col("bi_dt") < "20240315"), format, target, "overwrite", options)
    write_format(src.where(F.col("bi_dt") >= "20240315"), format, target, save_mode, options)
    return spark.read.format(format).options(**(options or {})).load(target)


def orders_console_preview(spark: SparkSession, base_dir: str, limit: int = 100, serializer: str = "plain") -> DataFrame:
    """Preview orders on the console (grid, JSON lines or schema) and return the previewed rows."""
    from conveyor.sinks.console import console_preview

    return console_preview(orders(spark, base_dir).select("order_id", "user_id", "amount", "status"), limit, serializer)


def orders_mail_report_extract(spark: SparkSession, base_dir: str, limit: int = 100000, out_dir: str | None = None) -> DataFrame:
    """A capped report of the latest orders: header row, formatted dates, comma-joined items."""
    from conveyor.sinks.report import report_extract

    src = orders(spark, base_dir)
    return report_extract(
        src,
        order=[F.desc("order_time"), F.asc("order_id")],
        columns={
            "order_id": F.col("order_id"),
            "order_time": F.date_format("order_time", TS_SECONDS),
            "user_name": F.col("user_name"),
            "amount": F.coalesce(F.col("amount").cast("decimal(38,2)").cast("string"), F.lit("")),
            "items": F.array_join("items", ","),
        },
        limit=limit,
        path=out_dir or scratch_path(spark, "orders-report"),
    )


# ---------------------------------------------------------------- store layouts and sharding


def orders_warehouse_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit orders to the warehouse order table's column types and defaults."""
    target = [
        ("order_id", "String"), ("shard_key", "Int32"), ("user_id", "Int64"), ("user_name", "String"),
        ("amount", "Decimal(18,2)"), ("qty", "Int32"), ("status", "String"), ("items", "Array(String)"),
        ("coupon", "Nullable(String)"), ("ship_city", "LowCardinality(String)"), ("discount", "Float64"),
    ]
    src = orders(spark, base_dir).select(*[n for n, _ in target if n != "discount"])
    return conform(src, target)


def orders_weighted_shard_assignment(spark: SparkSession, base_dir: str, weights: tuple[int, ...] = (3, 1, 2, 2)) -> DataFrame:
    """Assign each order a shard by cumulative weights over ``user_id``."""
    src = orders(spark, base_dir).select("order_id", "user_id")
    return route_shards(src, list(weights), "user_id")


SHARD_FILE_COLUMNS = ["order_id", "shard_key", "user_id", "user_name", "order_time", "bi_dt"]


def orders_shard_bulk_files(spark: SparkSession, base_dir: str, weights: tuple[int, ...] = (1, 2, 3), out_dir: str | None = None) -> DataFrame:
    """Route orders to weighted shards by ``shard_key`` and write tab-separated files per shard.

    Rows are checkpointed once after routing (random shards for NULL keys must
    not change between the write and the returned table), written with
    ``partitionBy("shard")`` so every shard's files come from many tasks, and
    read back from the shard folders.
    """
    from conveyor.sinks.stores import write_shard_files

    src = orders(spark, base_dir).select(*SHARD_FILE_COLUMNS)
    routed = route_shards(src, list(weights), "shard_key")
    types = dict((f.name, f.dataType) for f in src.schema.fields)
    from conveyor.operators.shaping import as_text

    line = F.concat_ws("\t", *[F.coalesce(as_text(F.col(c), types[c], TS_SECONDS), F.lit("")) for c in SHARD_FILE_COLUMNS])
    lines = routed.select("order_id", "shard", line.alias("line"))
    out = out_dir or scratch_path(spark, "orders-shards")
    back = write_shard_files(lines, out)
    return back.select(F.split("line", "\t")[0].alias("order_id"), "shard", "line")


def orders_delimited_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load orders as tab-delimited lines with \\N for NULL, in checked batches; returns the loaded lines."""
    cols = [c for c in ORDER_COLUMNS if c != "items"]
    src = orders(spark, base_dir)
    return load_checked(src.select("order_id", encode_delimited(src, cols, "\t").alias("line")), scratch_path(spark, "delimited-load"))


def orders_json_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load orders as JSON objects with every value a string (NULL as null), in checked batches; returns the loaded objects."""
    cols = [c for c in ORDER_COLUMNS if c != "items"]
    src = orders(spark, base_dir)
    return load_checked(src.select("order_id", encode_json_strings(src, cols).alias("doc")), scratch_path(spark, "json-load"))


def orders_wide_column_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load orders into a wide-column store in overwrite mode: row key user_id + order_id, one cell per non-NULL value; returns the stored cells."""
    src = orders(spark, base_dir).select("user_id", "order_id", *[c for c in ORDER_COLUMNS if c not in ("user_id", "order_id")])
    table = f"order_cells_{uuid.uuid4().hex[:8]}"
    load_cells(to_cells(src, ["user_id", "order_id"], "f"), table, scratch_path(spark, table), "overwrite")
    return spark.table(table)


def orders_add_prefixed_uuid(spark: SparkSession, base_dir: str, prefix: str = "so-") -> DataFrame:
    """Tag every order with ``prefix`` + a random UUID, materialised so every sink sees the same id."""
    return add_prefixed_uuid(orders(spark, base_dir).select("order_id"), "row_uuid", prefix)


# ---------------------------------------------------------------- joins, aggregates, windows


def orders_enriched_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inner join of orders with user accounts on the user id (the user table is the lookup side).

    Spark broadcasts the user table only when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks at run time);
    otherwise a sort-merge join runs, with AQE splitting a hot user's partition.
    """
    o = orders(spark, base_dir).select("order_id", "user_id", "order_time", "amount")
    u = read_table(spark, base_dir, "user_accounts").select(
        F.col("user_id").alias("uid"), F.regexp_replace("user_name", r"^\s+|\s+\z", "").alias("account_name"), "city", "age"
    )
    return o.join(u, o.user_id == u.uid, "inner").select("order_id", "user_id", "order_time", "amount", "account_name", "city", "age")


def orders_accounts_stored_for_joins(spark: SparkSession, base_dir: str, buckets: int = 64) -> DataFrame:
    """Orders with name and city of their account, from tables stored by account.

    Both tables are shuffled once, when they are stored; this join and all later ones by
    account read matching buckets side by side.  Orders without an account have NULLs.
    """
    name = uuid.uuid4().hex[:8]
    users = read_table(spark, base_dir, "user_accounts").select("user_id", "user_name", "city")
    accounts = store_in_buckets(users.withColumnsRenamed({"user_name": "account_name", "city": "account_city"}), f"accounts_by_id_{name}", "user_id", buckets)
    stored = store_in_buckets(orders(spark, base_dir), f"orders_by_account_{name}", "user_id", buckets)
    return stored.join(accounts, "user_id", "left").select("order_id", "user_id", "order_time", "amount", "account_name", "account_city")


ORDERS_ACCOUNTS_STORED_SQL = """
SELECT order_id, o.user_id, order_time, amount, u.user_name AS account_name, u.city AS account_city
FROM shop_orders o LEFT JOIN user_accounts u ON u.user_id = o.user_id
"""

PRICE_BANDS = [("small", 0, 50), ("medium", 50, 500), ("large", 500, 5000), ("overlap", 400, 600)]


def orders_price_band_join(spark: SparkSession, base_dir: str, bands: list[tuple[str, float, float]] | None = None) -> DataFrame:
    """Range join of orders to price bands (low <= amount < high); an order may get several bands.

    The band table is a parameter of a few rows, so it is broadcast and the join
    runs as a broadcast nested-loop join with no shuffle of the orders.
    """
    rows = bands or PRICE_BANDS
    band_df = spark.createDataFrame([(b, float(lo), float(hi)) for b, lo, hi in rows], "band string, low double, high double")
    band_df = band_df.select("band", F.col("low").cast("decimal(18,2)").alias("low"), F.col("high").cast("decimal(18,2)").alias("high"))
    o = orders(spark, base_dir).select("order_id", "amount").where(F.col("amount").isNotNull())
    j = o.join(F.broadcast(band_df), (o.amount >= band_df.low) & (o.amount < band_df.high), "inner")
    return j.select("order_id", "band", "amount")


def orders_rank_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: row number, rank, dense rank and quartile of orders by amount (NULLs last).

    No step sends one user's orders to one task: row numbers come from the
    chunked ordered scan; rank and dense rank from a chunked running count over
    the distinct (user, amount) groups; the quartile needs the user's order
    count, joined back by user (AQE splits a hot user's partition).
    """
    o = orders(spark, base_dir).select("order_id", "user_id", "amount")
    rows = sequence_neighbours(o, "user_id", [F.desc_nulls_last("amount"), F.asc("order_id")], "amount")
    groups = o.groupBy("user_id", "amount").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = sequence_neighbours(groups, "user_id", [F.desc_nulls_last("amount")], "amount", sum_col="cnt")
    ranked = ranked.select(
        F.col("user_id").alias("g_user"), F.col("amount").alias("g_amount"),
        (F.col("run_sum") - F.col("cnt") + 1).cast("int").alias("rnk"), F.col("seq").cast("int").alias("dense_rnk"),
    )
    sizes = groups.groupBy(F.col("user_id").alias("s_user")).agg(F.sum("cnt").alias("n"))
    j = rows.join(ranked, (rows.user_id == ranked.g_user) & rows.amount.eqNullSafe(ranked.g_amount)).join(sizes, rows.user_id == sizes.s_user)
    rn, n = F.col("seq"), F.col("n")
    q, r = F.floor(n / 4), n % 4
    big = r * (q + 1)
    tile = F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1).otherwise(r + F.floor((rn - big - 1) / q) + 1)
    return j.select("order_id", "user_id", "amount", rn.cast("int").alias("row_num"), "rnk", "dense_rnk", tile.cast("int").alias("quartile"))


def running_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, in time order: running total of amounts and moving average of the last three orders.

    Uses the chunked ordered scan of :mod:`conveyor.operators.windows`, so a user
    holding a large share of all orders is spread over many tasks.
    """
    o = orders(spark, base_dir).select("order_id", "user_id", "order_time", "amount")
    s = sequence_neighbours(o, "user_id", [F.col("order_time"), F.col("order_id")], "amount", sum_col="amount", lookback=2)
    vals = [F.col("amount"), F.col("prev_sum_1"), F.col("prev_sum_2")]
    n = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in vals), F.lit(0))
    total = sum((F.coalesce(v, F.lit(0)) for v in vals), F.lit(0))
    avg = F.when(n > 0, F.round(total.cast("decimal(28,6)") / n, 2))
    return s.select("order_id", "user_id", F.col("run_sum").cast("decimal(28,2)").alias("running_total"), avg.cast("decimal(28,2)").alias("moving_avg3"))


def orders_revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by day and normalised status with day subtotals and a grand total (grouping sets)."""
    orders(spark, base_dir).withColumn("status_norm", norm_lower("status")).createOrReplaceTempView("__orders_norm")
    return spark.sql(
        """
        SELECT bi_dt, status_norm, CAST(grouping_id(bi_dt, status_norm) AS INT) AS g,
               count(1) AS orders, sum(amount) AS revenue
        FROM __orders_norm
        GROUP BY GROUPING SETS ((bi_dt, status_norm), (bi_dt), ())
        """
    ).select(
        "bi_dt", "status_norm",
        F.when(F.col("g") == 0, 0).when(F.col("g") == 1, 1).otherwise(2).cast("int").alias("level"),
        "orders", F.col("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def order_item_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and product: occurrences in item arrays and distinct orders containing it."""
    o = orders(spark, base_dir).select("bi_dt", "items", F.explode(F.array_distinct("items")).alias("item"))
    repeats = F.size(F.filter("items", lambda x: x.eqNullSafe(F.col("item"))))
    return o.groupBy("bi_dt", "item").agg(F.sum(repeats).cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("orders"))


ORDER_LINE_FIELDS = ["name", "age", "city", "amount", "order_time"]


def typed_order_lines(df: DataFrame) -> DataFrame:
    """Decode ``name;age;city;amount;time`` text into typed columns; bad values become NULL."""
    parts = F.split(F.col("raw_message"), ";")
    from conveyor.functions.text import java_trim

    p = [java_trim(F.get(parts, i)) for i in range(5)]
    amount = F.when(p[3].rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), p[3].try_cast("decimal(18,2)"))
    return df.select(
        "kafka_partition", "msg_offset",
        p[0].alias("name"),
        F.when(p[1].rlike(r"^[+-]?\d{1,10}$"), p[1].try_cast("int")).alias("age"),
        p[2].alias("city"),
        amount.alias("amount"),
        F.when(p[4].rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"), F.try_to_timestamp(p[4], F.lit("yyyy-MM-dd'T'HH:mm:ss"))).alias("order_ts"),
    )


def order_line_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_messages").where(F.col("topic") == "order_lines")


def orders_from_two_sources_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """UNION ALL and UNION DISTINCT of table orders and orders decoded from the order_lines topic."""
    left = orders(spark, base_dir).select(F.lit("table").alias("source"), F.col("user_name").alias("customer"), "amount")
    lines = typed_order_lines(order_line_messages(spark, base_dir).where(F.col("raw_message").isNotNull()))
    right = lines.select(F.lit("topic").alias("source"), F.col("name").alias("customer"), "amount")
    both = left.unionByName(right)
    return both.select(F.lit("all").alias("variant"), "*").unionByName(both.distinct().select(F.lit("distinct").alias("variant"), "*"))


def order_lines_split_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split order_lines payloads on the regex ";" into five trimmed, padded text columns."""
    from conveyor.operators.split import split_columns

    msgs = order_line_messages(spark, base_dir).select("kafka_partition", "msg_offset", "raw_message")
    return split_columns(msgs, ORDER_LINE_FIELDS, ";", "raw_message")


def order_lines_split_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same split as a ``map<string,string>`` column ``parts``."""
    from conveyor.operators.split import split_map

    msgs = order_line_messages(spark, base_dir).select("kafka_partition", "msg_offset", "raw_message")
    return split_map(msgs, ORDER_LINE_FIELDS, "parts", ";", "raw_message")


def catalog_query_source(spark: SparkSession, base_dir: str, query: str | None = None, database: str | None = None) -> DataFrame:
    """Use a SQL query over catalog tables as the job's source (switching database first when given)."""
    from conveyor.sources.catalog import catalog_query

    orders(spark, base_dir).createOrReplaceTempView("shop_orders")
    q = query or "SELECT order_id, user_id, amount FROM shop_orders WHERE status = 'paid' AND amount >= 100"
    return catalog_query(spark, q, database)


# Reference SQL (DuckDB) for the jobs above.
_JT = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

ORDERS_REVENUE_ROLLUP_SQL = f"""
WITH o AS (SELECT *, lower({_JT.format('status')}) AS status_norm FROM shop_orders)
SELECT bi_dt, status_norm, CAST(CASE grouping(bi_dt, status_norm) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       count(*) AS orders, sum(amount) AS revenue
FROM o GROUP BY GROUPING SETS ((bi_dt, status_norm), (bi_dt), ())
"""

ORDER_ITEM_COUNTS_SQL = """
WITH e AS (SELECT order_id, bi_dt, unnest(items) AS item FROM shop_orders)
SELECT bi_dt, item, count(*) AS occurrences, count(DISTINCT order_id) AS orders FROM e GROUP BY 1, 2
"""

ORDERS_PRICE_BAND_JOIN_SQL = """
WITH b(band, low, high) AS (VALUES ('small', 0, 50), ('medium', 50, 500), ('large', 500, 5000), ('overlap', 400, 600))
SELECT o.order_id, b.band, o.amount FROM shop_orders o JOIN b ON o.amount >= b.low AND o.amount < b.high
"""

ORDERS_ENRICHED_BY_ACCOUNT_SQL = """
SELECT o.order_id, o.user_id, o.order_time, o.amount,
       regexp_replace(u.user_name, '^\\s+|\\s+$', '', 'g') AS account_name, u.city, u.age
FROM shop_orders o JOIN user_accounts u ON o.user_id = u.user_id
"""

ORDERS_RANK_PER_USER_SQL = """
SELECT order_id, user_id, amount,
  row_number() OVER (PARTITION BY user_id ORDER BY amount DESC NULLS LAST, order_id) AS row_num,
  rank() OVER (PARTITION BY user_id ORDER BY amount DESC NULLS LAST) AS rnk,
  dense_rank() OVER (PARTITION BY user_id ORDER BY amount DESC NULLS LAST) AS dense_rnk,
  ntile(4) OVER (PARTITION BY user_id ORDER BY amount DESC NULLS LAST, order_id) AS quartile
FROM shop_orders
"""

RUNNING_ORDER_TOTALS_SQL = """
SELECT order_id, user_id,
  CAST(sum(amount) OVER (PARTITION BY user_id ORDER BY order_time, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_total,
  CASE WHEN n3 > 0 THEN (2 * s3 + n3) // (2 * n3) / 100.0 END AS moving_avg3
FROM (
  SELECT *,
    sum(CAST(amount * 100 AS BIGINT)) OVER (PARTITION BY user_id ORDER BY order_time, order_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
    count(amount) OVER (PARTITION BY user_id ORDER BY order_time, order_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3
  FROM shop_orders
)
"""

ORDERS_WEIGHTED_SHARD_SQL = """
SELECT order_id, user_id,
  CASE WHEN ((user_id % 8) + 8) % 8 < 3 THEN 1 WHEN ((user_id % 8) + 8) % 8 < 4 THEN 2
       WHEN ((user_id % 8) + 8) % 8 < 6 THEN 3 ELSE 4 END AS shard
FROM shop_orders
"""

ORDERS_WAREHOUSE_CONFORM_SQL = """
SELECT coalesce(order_id, '') AS order_id, coalesce(shard_key, 0) AS shard_key, coalesce(user_id, 0) AS user_id,
  coalesce(user_name, '') AS user_name, coalesce(amount, 0) AS amount, coalesce(qty, 0) AS qty,
  coalesce(status, '') AS status, items, coupon, coalesce(ship_city, '') AS ship_city, CAST(0 AS DOUBLE) AS discount
FROM shop_orders
"""

CATALOG_QUERY_SOURCE_SQL = """
SELECT order_id, user_id, amount FROM shop_orders WHERE status = 'paid' AND amount >= 100
"""

ORDER_LINES_SPLIT_COLUMNS_SQL = f"""
WITH s AS (SELECT kafka_partition, msg_offset, raw_message, string_split_regex(raw_message, ';') AS p
           FROM topic_messages WHERE topic = 'order_lines')
SELECT kafka_partition, msg_offset, raw_message,
  {", ".join(f"CASE WHEN raw_message IS NULL THEN NULL ELSE coalesce({_JT.format(f'p[{i + 1}]')}, '') END AS {n}" for i, n in enumerate(ORDER_LINE_FIELDS))}
FROM s
"""

ORDERS_FROM_TWO_SOURCES_UNION_SQL = f"""
WITH l AS (SELECT 'table' AS source, user_name AS customer, amount FROM shop_orders),
t AS (
  SELECT string_split(raw_message, ';') AS p FROM topic_messages WHERE topic = 'order_lines' AND raw_message IS NOT NULL
),
r AS (
  SELECT 'topic' AS source, {_JT.format('p[1]')} AS customer,
    CASE WHEN regexp_full_match({_JT.format('p[4]')}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST({_JT.format('p[4]')} AS DECIMAL(18,2)) END AS amount
  FROM t
),
b AS (SELECT * FROM l UNION ALL SELECT * FROM r)
SELECT 'all' AS variant, * FROM b
UNION ALL
SELECT 'distinct' AS variant, * FROM (SELECT DISTINCT * FROM b)
"""
