"""Jobs that need to know what was true at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conveyor.functions.text import java_trim
from conveyor.operators.history import as_of_join, carry, change_periods, extend_periods
from conveyor.operators.ranges import range_join
from conveyor.operators.windows import sequence_neighbours
from conveyor.sources.tables import read_table

VALUES = ["account_name", "balance", "visits", "status"]


def _account_changes(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The snapshot as changes without an id, which come first at equal times, and the change feed."""
    columns = ["account_id", "changed_at", "change_id", "removed", *VALUES]
    first = read_table(spark, base_dir, "account_snapshot").withColumns(
        {"changed_at": F.col("updated_at"), "change_id": F.lit(None).cast("bigint"), "removed": F.lit(False)}
    )
    feed = read_table(spark, base_dir, "account_changes").withColumn("removed", F.upper(java_trim("op")) == "D")
    return first.select(columns), feed.select(columns)


def orders_with_account_state_at_order_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with status and balance of its account as they were when it was placed."""
    first, feed = _account_changes(spark, base_dir)
    changes = first.unionByName(feed).select(F.col("account_id").alias("user_id"), "changed_at", "change_id", "removed", "status", "balance")
    orders = read_table(spark, base_dir, "shop_orders").select("order_id", "user_id", "order_time", "amount")
    found = as_of_join(orders, changes, "user_id", "order_time", "order_id", "changed_at", "change_id", "state")
    known = F.coalesce(~F.col("state.removed"), F.lit(False))
    state = {"state_since": "changed_at", "account_status": "status", "account_balance": "balance"}
    return found.select(*orders.columns, known.alias("known"), *(F.when(known, F.col(f"state.{c}")).alias(name) for name, c in state.items()))


def account_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history table of accounts: opened from the snapshot, extended by the change feed."""
    first, feed = _account_changes(spark, base_dir)
    how = ("account_id", "changed_at", "change_id", F.col("removed"), VALUES)
    return extend_periods(change_periods(first, *how), feed, *how)


def account_history_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which values each account had, from when to when."""
    return account_history(spark, base_dir).drop("from_id", "to_id")


def account_period_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue of each period of an account's history that had any."""
    periods = account_history(spark, base_dir).select(F.col("account_id").alias("user_id"), "valid_from", "valid_to", "status")
    orders = read_table(spark, base_dir, "shop_orders").select("user_id", "order_time", "amount")
    found = range_join(orders, periods, "order_time", "valid_from", "valid_to", ["user_id"])
    totals = found.groupBy("user_id", "valid_from", "status").agg(F.count("*").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    return totals.withColumnRenamed("user_id", "account_id")


def account_daily_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts and their total balance by status at the end of each day that has changes.

    An account counts with what changed since its last close: it leaves one status and enters
    another.  These differences are summed up over the days, so accounts are not repeated for days without changes.
    """
    first, feed = _account_changes(spark, base_dir)
    at = F.struct(F.col("changed_at").alias("at"), F.col("change_id").alias("id"))
    rows = first.unionByName(feed).select(
        "account_id", "changed_at", "change_id", "removed", F.when(F.col("removed"), at).alias("gone"),
        *(F.when(~F.col("removed") & F.col(c).isNotNull(), F.struct(at.alias("moment"), F.col(c).alias("value"))).alias(c) for c in ("status", "balance")),
    )
    known = carry(rows, "account_id", ["changed_at", "change_id"], last=["gone", "status", "balance"])
    status, balance = (F.when(F.col("gone").isNull() | (F.col(f"{c}.moment") > F.col("gone")), F.col(f"{c}.value")) for c in ("status", "balance"))
    state = F.when(~F.col("removed"), F.struct(F.coalesce(F.lower(F.trim(status)), F.lit("unknown")).alias("status"), F.coalesce(balance, F.lit(0)).cast("decimal(28,2)").alias("balance")))
    # Wrapped in an array, as an account that was removed has no state.
    closes = known.groupBy("account_id", F.to_date("changed_at").alias("day")).agg(F.max_by(F.array(state), at).alias("now"))
    closes = closes.withColumn("before", F.lag("now").over(Window.partitionBy("account_id").orderBy("day")))  # a row for each day at most
    sides = [F.struct(F.lit(sign).alias("sign"), F.col(c)[0].alias("state")) for c, sign in (("now", 1), ("before", -1))]
    moves = closes.select("day", F.explode(F.array(*sides)).alias("move"))
    moves = moves.where("move.state is not null").groupBy("move.state.status", "day").agg(F.sum("move.sign").alias("accounts"), F.sum(F.col("move.sign") * F.col("move.state.balance")).alias("balance"))
    by_day = Window.partitionBy("status").orderBy("day")
    totals = moves.select("status", F.col("day").cast("timestamp").alias("since"), F.lead(F.col("day").cast("timestamp")).over(by_day).alias("until"),
                          F.sum("accounts").over(by_day).alias("accounts"), F.sum("balance").over(by_day).cast("decimal(28,2)").alias("balance"))
    days = feed.select(F.to_date("changed_at").cast("timestamp").alias("day")).distinct()
    return range_join(days, totals.where("accounts > 0"), "day", "since", "until").select(F.to_date("day").alias("day"), "status", "accounts", "balance")


def host_outage_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages of each host, with the orders placed meanwhile and their revenue.

    Orders are not paired with outages: both ends of an outage look up how many
    orders there were until then, and the difference is what it lasted for.
    """
    points = read_table(spark, base_dir, "metric_points").where("healthy is not null")
    states = points.groupBy("host", "ts_ms").agg(F.min("healthy").alias("healthy"))
    turns = sequence_neighbours(states, "host", [F.col("ts_ms")], "healthy").where("prev_1 is null and not healthy or prev_1 <> healthy")
    ends = sequence_neighbours(turns.select("host", "ts_ms", "healthy"), "host", [F.col("ts_ms")], "ts_ms").where("not healthy")
    outages = ends.select("host", F.col("ts_ms").alias("down_from_ms"), F.col("next_1").alias("down_until_ms"))

    orders = read_table(spark, base_dir, "shop_orders").select(
        F.lit(0).alias("all"), F.unix_micros("order_time").alias("at"), F.lit(1).alias("kind"), F.col("order_id").alias("id"),
        F.lit(1).cast("bigint").alias("orders"), F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )
    never = F.lit((1 << 63) - 1)
    moments = outages.select(
        "host", "down_from_ms", "down_until_ms", F.inline(F.array(F.struct(F.col("down_from_ms").alias("ms"), F.lit(-1).alias("sign")), F.struct(F.col("down_until_ms").alias("ms"), F.lit(1).alias("sign"))))
    )
    moments = moments.select(F.lit(0).alias("all"), F.coalesce(F.col("ms") * 1000, never).alias("at"), F.lit(0).alias("kind"), F.concat_ws(" ", "host", "down_from_ms", "sign").alias("id"),
                             F.struct("host", "down_from_ms", "down_until_ms", "sign").alias("outage"))
    totals = carry(orders.unionByName(moments, allowMissingColumns=True), "all", ["at", "kind", "id"], sums=["orders", "revenue"]).where("kind = 0")
    parts = [F.sum(F.col(c) * F.col("outage.sign")).cast(kind).alias(c) for c, kind in (("orders", "bigint"), ("revenue", "decimal(28,2)"))]
    return totals.groupBy("outage.host", "outage.down_from_ms", "outage.down_until_ms").agg(*parts)


ORDERS_WITH_ACCOUNT_STATE_SQL = """
WITH changes AS (
    SELECT account_id, updated_at AS at, -1 AS id, false AS removed, status, balance FROM account_snapshot
    UNION ALL
    SELECT account_id, changed_at, change_id, upper(trim(op)) = 'D', status, balance FROM account_changes
), found AS (
    SELECT o.order_id, c.*, row_number() OVER (PARTITION BY o.order_id ORDER BY c.at DESC, c.id DESC) AS place
    FROM shop_orders o JOIN changes c ON c.account_id = o.user_id AND c.at <= o.order_time
)
SELECT o.order_id, o.user_id, o.order_time, o.amount, f.order_id IS NOT NULL AS known, f.at AS state_since, f.status AS account_status, f.balance AS account_balance
FROM shop_orders o LEFT JOIN found f ON f.order_id = o.order_id AND f.place = 1 AND NOT f.removed
"""

ACCOUNT_HISTORY_PERIODS_SQL = """
WITH changes AS (
    SELECT account_id, updated_at AS moment, -1 AS id, false AS removed, account_name, balance, visits, status FROM account_snapshot
    UNION ALL
    SELECT account_id, changed_at, change_id, upper(trim(op)) = 'D', account_name, balance, visits, status FROM account_changes
), ordered AS (
    SELECT *, lead(moment) OVER (PARTITION BY account_id ORDER BY moment, id) AS next_at FROM changes
)
SELECT account_id, moment AS valid_from, next_at AS valid_to, account_name, balance, visits, status
FROM ordered WHERE NOT removed AND (next_at IS NULL OR next_at > moment)
"""

ACCOUNT_PERIOD_ORDERS_SQL = f"""
SELECT p.account_id, p.valid_from, p.status, count(*) AS orders, coalesce(sum(o.amount), 0) AS revenue
FROM ({ACCOUNT_HISTORY_PERIODS_SQL}) p
JOIN shop_orders o ON o.user_id = p.account_id AND o.order_time >= p.valid_from AND (p.valid_to IS NULL OR o.order_time < p.valid_to)
GROUP BY ALL
"""

ACCOUNT_DAILY_CLOSE_SQL = """
WITH changes AS (
    SELECT account_id, updated_at AS moment, -1 AS id, false AS removed, status, balance FROM account_snapshot
    UNION ALL
    SELECT account_id, changed_at, change_id, upper(trim(op)) = 'D', status, balance FROM account_changes
), lives AS (
    SELECT *, sum(removed::INT) OVER (PARTITION BY account_id ORDER BY moment, id) AS life FROM changes
), known AS (
    SELECT account_id, moment, id, removed, last_value(status IGNORE NULLS) OVER w AS status, last_value(balance IGNORE NULLS) OVER w AS balance
    FROM (SELECT * REPLACE (CASE WHEN NOT removed THEN status END AS status, CASE WHEN NOT removed THEN balance END AS balance) FROM lives)
    WINDOW w AS (PARTITION BY account_id, life ORDER BY moment, id)
), closes AS (
    SELECT d.day, arg_max(k, (k.moment, k.id)) AS k
    FROM (SELECT DISTINCT CAST(changed_at AS DATE) AS day FROM account_changes) d JOIN known k ON CAST(k.moment AS DATE) <= d.day GROUP BY d.day, k.account_id
)
SELECT day, coalesce(lower(trim(k.status)), 'unknown') AS status, count(*) AS accounts, coalesce(sum(k.balance), 0) AS balance
FROM closes WHERE NOT k.removed GROUP BY ALL
"""

HOST_OUTAGE_ORDERS_SQL = """
WITH states AS (
    SELECT host, ts_ms, bool_and(healthy) AS healthy FROM metric_points WHERE healthy IS NOT NULL GROUP BY ALL
), turns AS (
    SELECT *, lag(healthy) OVER (PARTITION BY host ORDER BY ts_ms) AS before FROM states
), outages AS (
    SELECT t.host, t.ts_ms AS down_from_ms,
           (SELECT min(s.ts_ms) FROM states s WHERE s.host = t.host AND s.healthy AND s.ts_ms > t.ts_ms) AS down_until_ms
    FROM turns t WHERE NOT healthy AND coalesce(before, true)
)
SELECT u.host, u.down_from_ms, u.down_until_ms, count(o.order_id) AS orders, coalesce(sum(o.amount), 0) AS revenue
FROM outages u LEFT JOIN shop_orders o
ON epoch_us(o.order_time) >= u.down_from_ms * 1000 AND (u.down_until_ms IS NULL OR epoch_us(o.order_time) < u.down_until_ms * 1000)
GROUP BY ALL
"""
