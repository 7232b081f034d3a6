"""Jobs over the user database, the account target table and its change feed."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.functions.text import java_trim, norm_lower
from conveyor.operators import keyed
from conveyor.session import scratch_path
from conveyor.sinks.keyed import create_keyed_table, replace_table, replace_table_once, stage
from conveyor.sources.tables import read_table

log = logging.getLogger(__name__)

ACCOUNT_VALUES = ["account_name", "balance", "visits", "status"]
CHANGE_ORDER = ["changed_at", "change_id"]


def _snapshot(spark, base_dir):
    return read_table(spark, base_dir, "account_snapshot")


def _changes(spark, base_dir):
    return read_table(spark, base_dir, "account_changes")


def latest_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per account: its latest change (greatest changed_at, then change_id), op normalised."""
    ch = _changes(spark, base_dir).withColumn("op", F.upper(java_trim("op")))
    return keyed.latest_per_key(ch, "account_id", CHANGE_ORDER, ["op", *ACCOUNT_VALUES])


def _target_table(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """Create a keyed catalog table holding the current snapshot; returns (table, root)."""
    table = f"{name}_{uuid.uuid4().hex[:8]}"
    root = scratch_path(spark, table)
    create_keyed_table(spark, table, _snapshot(spark, base_dir), root)
    return table, root


def account_changes_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the change feed: latest change per account wins; D deletes, others overwrite all columns.

    Steps: reduce to one row per key, stage the reduced rows, merge them into
    the target in one set-based statement, and switch the table atomically.
    Rerunning with the same feed gives the same table.
    """
    table, root = _target_table(spark, base_dir, "accounts_upsert")
    staged = stage(latest_changes(spark, base_dir), "account-upsert-stage")
    incoming = staged.select("account_id", *ACCOUNT_VALUES, F.col("changed_at").alias("updated_at"), "op")
    merged = keyed.upsert(spark.table(table), incoming, "account_id", delete=F.col("op") == "D")
    replace_table(spark, table, merged, root)
    return spark.table(table)


def account_changes_increment(spark: SparkSession, base_dir: str, load_id: str = "account-changes") -> DataFrame:
    """Load changes with balance and visits added to the stored values (NULL if any side is NULL).

    The load is recorded by id, so replaying the same load leaves the table as it is.
    """
    table, root = _target_table(spark, base_dir, "accounts_increment")
    staged = stage(_changes(spark, base_dir), "account-increment-stage")
    merged = keyed.increment(
        spark.table(table), staged, "account_id", ["balance", "visits"], CHANGE_ORDER,
        ["account_name", "status"], {"updated_at": "changed_at"},
    )
    replace_table_once(spark, table, merged, root, load_id)
    return spark.table(table)


def account_changes_keep_old_on_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert latest changes keeping the stored value wherever the incoming value is NULL."""
    table, root = _target_table(spark, base_dir, "accounts_keep_old")
    staged = stage(latest_changes(spark, base_dir), "account-keep-old-stage")
    merged = keyed.keep_old_on_null(
        spark.table(table), staged, "account_id", ACCOUNT_VALUES, {"updated_at": F.col("i.changed_at")}
    )
    replace_table(spark, table, merged, root)
    return spark.table(table)


def account_keyed_write_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The target after writing the latest changes under insert, update, upsert and insert-ignore.

    Insert raises on an existing key; the clash is logged and that mode gives no rows.
    """
    cols = ["account_id", *ACCOUNT_VALUES]
    target = _snapshot(spark, base_dir).select(*cols)
    incoming = stage(latest_changes(spark, base_dir).select(*cols), "account-modes-stage")
    parts = []
    for mode, fn in keyed.KEYED_MODES.items():
        try:
            result = fn(target, incoming, "account_id")
        except keyed.KeyConflict as exc:
            log.warning("keyed write mode %s refused: %s", mode, exc)
            continue
        parts.append(result.select(F.lit(mode).alias("mode"), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _users(spark, base_dir):
    return read_table(spark, base_dir, "user_accounts")


def accounts_without_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with no order (anti join), flagged by whether they have changes / a snapshot row (semi joins)."""
    users = _users(spark, base_dir).select("user_id")
    no_orders = users.join(read_table(spark, base_dir, "shop_orders").select("user_id"), "user_id", "left_anti")
    changed = _changes(spark, base_dir).select(F.col("account_id").alias("user_id")).distinct().withColumn("has_changes", F.lit(True))
    snap = _snapshot(spark, base_dir).select(F.col("account_id").alias("user_id")).withColumn("in_snapshot", F.lit(True))
    out = no_orders.join(changed, "user_id", "left").join(snap, "user_id", "left")
    return out.select("user_id", F.coalesce("has_changes", F.lit(False)).alias("has_changes"), F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot"))


def snapshot_users_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer join of source users and target accounts: both, source_only or target_only."""
    u = _users(spark, base_dir).select("user_id", "user_name")
    s = _snapshot(spark, base_dir).select("account_id", "account_name")
    j = u.join(s, u.user_id == s.account_id, "full_outer")
    state = F.when(F.col("user_id").isNotNull() & F.col("account_id").isNotNull(), "both").when(F.col("user_id").isNotNull(), "source_only").otherwise("target_only")
    same = F.when(
        state == "both",
        F.when(F.col("user_name").isNotNull() & F.col("account_name").isNotNull(), F.lower(F.trim(F.regexp_replace("user_name", r"^\s+|\s+\z", ""))) == F.lower(F.regexp_replace("account_name", r"^\s+|\s+\z", ""))).otherwise(F.lit(False)),
    )
    return j.select(F.coalesce("user_id", "account_id").alias("id"), state.alias("state"), same.alias("name_matches"))


def user_age_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sink-ready user columns via CASE, COALESCE and casts."""
    _users(spark, base_dir).createOrReplaceTempView("__users")
    return spark.sql(
        """
        SELECT user_id,
          CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '<18' WHEN age < 35 THEN '18-34'
               WHEN age < 55 THEN '35-54' ELSE '55+' END AS age_band,
          COALESCE(lower(trim(city)), 'n/a') AS city_clean,
          CAST(year(signup_date) AS STRING) AS signup_year,
          CAST(datediff(DATE'2024-03-01', signup_date) AS INT) AS tenure_days
        FROM __users
        """
    )


def users_older_than_city_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users older than their city's average age (correlated subquery; Catalyst decorrelates it to an aggregate join)."""
    _users(spark, base_dir).select("user_id", "age", norm_lower("city").alias("city_key")).where(
        F.col("city_key").isNotNull() & F.col("age").isNotNull()
    ).createOrReplaceTempView("__users_city")
    return spark.sql(
        """
        SELECT u.user_id, u.city_key, u.age,
               (SELECT avg(x.age) FROM __users_city x WHERE x.city_key = u.city_key) AS city_avg
        FROM __users_city u
        WHERE u.age > (SELECT avg(y.age) FROM __users_city y WHERE y.city_key = u.city_key)
        """
    )


def users_set_operations(spark: SparkSession, base_dir: str) -> DataFrame:
    """INTERSECT / EXCEPT (distinct and ALL) of id sets across sources, tagged by operation."""
    users = _users(spark, base_dir).select(F.col("user_id").alias("id"))
    snap = _snapshot(spark, base_dir).select(F.col("account_id").alias("id"))
    ch = _changes(spark, base_dir).select(F.col("account_id").alias("id"))
    od = read_table(spark, base_dir, "shop_orders").select(F.col("user_id").alias("id"))
    parts = [
        users.intersect(snap).select(F.lit("in_both").alias("op"), "id"),
        users.subtract(snap).select(F.lit("missing").alias("op"), "id"),
        ch.exceptAll(od).select(F.lit("changed_not_ordered_all").alias("op"), "id"),
        ch.intersectAll(od).select(F.lit("changed_and_ordered_all").alias("op"), "id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accounts_to_kv_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """User accounts as key-value rows by column position, for each of the five store shapes."""
    from conveyor.sinks.stores import to_kv_rows

    u = _users(spark, base_dir)
    parts = [
        to_kv_rows(u.select("user_code", "user_name"), "KV"),
        to_kv_rows(u.select("user_code", "user_name"), "HASH", "users"),
        to_kv_rows(u.select("user_code", "age"), "ZSET", "ages"),
        to_kv_rows(u.select("user_code"), "SET", "users_set"),
        to_kv_rows(u.select("user_code"), "LIST", "users_list"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accounts_to_topic_messages(spark: SparkSession, base_dir: str, semantic: str = "at_least_once") -> DataFrame:
    """One keyless JSON message per user (NULL columns left out); exactly-once delivery is refused."""
    from conveyor.sinks.messages import to_messages

    u = _users(spark, base_dir)
    msgs = to_messages(u, semantic=semantic)
    return msgs.select(F.get_json_object("value", "$.user_id").cast("bigint").alias("user_id"), "msg_key", "value")


_JT = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

# Reference SQL (DuckDB) for the jobs above.
_LATEST_SQL = f"""
  SELECT * FROM (
    SELECT *, upper({_JT.format('op')}) AS op_n,
           row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM account_changes) WHERE rn = 1
"""

ACCOUNT_CHANGES_UPSERT_SQL = f"""
WITH l AS ({_LATEST_SQL})
SELECT account_id, account_name, balance, visits, status, updated_at FROM account_snapshot
WHERE account_id NOT IN (SELECT account_id FROM l)
UNION ALL
SELECT account_id, account_name, balance, visits, status, changed_at FROM l WHERE op_n <> 'D'
"""

ACCOUNT_CHANGES_INCREMENT_SQL = f"""
WITH l AS ({_LATEST_SQL}),
a AS (
  SELECT account_id,
    CASE WHEN count(*) FILTER (WHERE balance IS NULL) > 0 THEN NULL ELSE sum(balance) END AS b,
    CASE WHEN count(*) FILTER (WHERE visits IS NULL) > 0 THEN NULL ELSE sum(visits) END AS v
  FROM account_changes GROUP BY account_id
)
SELECT coalesce(a.account_id, s.account_id) AS account_id,
  CASE WHEN a.account_id IS NULL THEN s.account_name ELSE l.account_name END AS account_name,
  CASE WHEN a.account_id IS NULL THEN s.balance WHEN s.account_id IS NOT NULL THEN s.balance + a.b ELSE a.b END AS balance,
  CASE WHEN a.account_id IS NULL THEN s.visits WHEN s.account_id IS NOT NULL THEN s.visits + a.v ELSE a.v END AS visits,
  CASE WHEN a.account_id IS NULL THEN s.status ELSE l.status END AS status,
  CASE WHEN a.account_id IS NULL THEN s.updated_at ELSE l.changed_at END AS updated_at
FROM account_snapshot s FULL OUTER JOIN a ON s.account_id = a.account_id
LEFT JOIN l ON l.account_id = a.account_id
"""

ACCOUNT_CHANGES_KEEP_OLD_ON_NULL_SQL = f"""
WITH l AS ({_LATEST_SQL})
SELECT coalesce(l.account_id, s.account_id) AS account_id,
  CASE WHEN l.account_id IS NULL THEN s.account_name ELSE coalesce(l.account_name, s.account_name) END AS account_name,
  CASE WHEN l.account_id IS NULL THEN s.balance ELSE coalesce(l.balance, s.balance) END AS balance,
  CASE WHEN l.account_id IS NULL THEN s.visits ELSE coalesce(l.visits, s.visits) END AS visits,
  CASE WHEN l.account_id IS NULL THEN s.status ELSE coalesce(l.status, s.status) END AS status,
  CASE WHEN l.account_id IS NULL THEN s.updated_at ELSE l.changed_at END AS updated_at
FROM account_snapshot s FULL OUTER JOIN l ON s.account_id = l.account_id
"""

ACCOUNT_KEYED_WRITE_MODES_SQL = f"""
WITH l AS ({_LATEST_SQL}),
t AS (SELECT account_id, account_name, balance, visits, status FROM account_snapshot),
i AS (SELECT account_id, account_name, balance, visits, status FROM l),
clash AS (SELECT count(*) AS n FROM i WHERE account_id IN (SELECT account_id FROM t))
SELECT 'insert' AS mode, * FROM (SELECT * FROM t UNION ALL SELECT * FROM i) WHERE (SELECT n FROM clash) = 0
UNION ALL SELECT 'update', * FROM (SELECT * FROM t WHERE account_id NOT IN (SELECT account_id FROM i)
  UNION ALL SELECT * FROM i WHERE account_id IN (SELECT account_id FROM t))
UNION ALL SELECT 'upsert', * FROM (SELECT * FROM t WHERE account_id NOT IN (SELECT account_id FROM i) UNION ALL SELECT * FROM i)
UNION ALL SELECT 'insert_ignore', * FROM (SELECT * FROM t UNION ALL SELECT * FROM i WHERE account_id NOT IN (SELECT account_id FROM t))
"""

ACCOUNTS_WITHOUT_ORDERS_SQL = """
SELECT u.user_id,
  EXISTS (SELECT 1 FROM account_changes c WHERE c.account_id = u.user_id) AS has_changes,
  EXISTS (SELECT 1 FROM account_snapshot s WHERE s.account_id = u.user_id) AS in_snapshot
FROM user_accounts u WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = u.user_id)
"""

SNAPSHOT_USERS_RECONCILE_SQL = """
SELECT coalesce(u.user_id, s.account_id) AS id,
  CASE WHEN u.user_id IS NOT NULL AND s.account_id IS NOT NULL THEN 'both'
       WHEN u.user_id IS NOT NULL THEN 'source_only' ELSE 'target_only' END AS state,
  CASE WHEN u.user_id IS NOT NULL AND s.account_id IS NOT NULL THEN
       coalesce(lower(regexp_replace(u.user_name, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(s.account_name, '^\\s+|\\s+$', '', 'g')), false) END AS name_matches
FROM user_accounts u FULL OUTER JOIN account_snapshot s ON u.user_id = s.account_id
"""

USER_AGE_BANDS_SQL = """
SELECT user_id,
  CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '<18' WHEN age < 35 THEN '18-34'
       WHEN age < 55 THEN '35-54' ELSE '55+' END AS age_band,
  coalesce(lower(trim(city)), 'n/a') AS city_clean,
  CAST(year(signup_date) AS VARCHAR) AS signup_year,
  CAST(DATE '2024-03-01' - signup_date AS INTEGER) AS tenure_days
FROM user_accounts
"""

USERS_OLDER_THAN_CITY_AVERAGE_SQL = f"""
WITH u AS (SELECT user_id, age, lower({_JT.format('city')}) AS city_key FROM user_accounts WHERE city IS NOT NULL AND age IS NOT NULL),
a AS (SELECT city_key, avg(age) AS city_avg FROM u GROUP BY city_key)
SELECT u.user_id, u.city_key, u.age, a.city_avg FROM u JOIN a USING (city_key) WHERE u.age > a.city_avg
"""

USERS_SET_OPERATIONS_SQL = """
SELECT 'in_both' AS op, id FROM (SELECT user_id AS id FROM user_accounts INTERSECT SELECT account_id FROM account_snapshot)
UNION ALL SELECT 'missing', id FROM (SELECT user_id AS id FROM user_accounts EXCEPT SELECT account_id FROM account_snapshot)
UNION ALL SELECT 'changed_not_ordered_all', id FROM (SELECT account_id AS id FROM account_changes EXCEPT ALL SELECT user_id FROM shop_orders)
UNION ALL SELECT 'changed_and_ordered_all', id FROM (SELECT account_id AS id FROM account_changes INTERSECT ALL SELECT user_id FROM shop_orders)
"""

ACCOUNTS_TO_KV_STORE_SQL = """
SELECT 'KV' AS data_type, user_code AS key, NULL AS field, user_name AS value, CAST(NULL AS DOUBLE) AS score, 0 AS ttl FROM user_accounts
UNION ALL SELECT 'HASH', 'users', user_code, user_name, NULL, 0 FROM user_accounts
UNION ALL SELECT 'ZSET', 'ages', NULL, user_code, CAST(age AS DOUBLE), 0 FROM user_accounts WHERE age IS NOT NULL
UNION ALL SELECT 'SET', 'users_set', NULL, user_code, NULL, 0 FROM user_accounts
UNION ALL SELECT 'LIST', 'users_list', NULL, user_code, NULL, 0 FROM user_accounts
"""
