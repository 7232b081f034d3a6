"""Values at a point in time: as-of joins, totals up to a moment, and validity periods.

All of them scan rows in the order of (key, time) in consecutive ranges, each in a task
of its own, so a key that holds a large share of the rows is spread over many
tasks.  What a range needs from earlier ones is a summary of at most two rows a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conveyor.operators.windows import _CHUNK, _chunked, sequence_neighbours


def carry(df: DataFrame, key: str, order: list[str], last: list[str] = (), sums: list[str] = ()) -> DataFrame:
    """Per key, in ascending ``order`` (null first): the latest value and the running sum up to each row.

    Columns in ``last`` become their latest non-null value, those in ``sums`` the sum so
    far, 0 at first.  ``order`` must make rows unique within a key.
    """
    data = _chunked(df, key, [F.col(c) for c in order], int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    edges = data.groupBy(_CHUNK).agg(F.min(key).alias("__low"), F.max(key).alias("__high"))
    at_edge = data.join(F.broadcast(edges), _CHUNK).where(f"`{key}` in (__low, __high)")
    place = F.struct(*order)
    parts = [F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(f"__last_{c}") for c in last]
    parts += [F.sum(c).alias(f"__sum_{c}") for c in sums]
    before = Window.partitionBy("__key").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    summary = at_edge.groupBy(F.col(_CHUNK).alias("__at"), F.col(key).alias("__key")).agg(*parts)
    summary = summary.select(
        "__at", "__key",
        *(F.last(f"__last_{c}", ignorenulls=True).over(before).alias(f"__last_{c}") for c in last),
        *(F.sum(f"__sum_{c}").over(before).alias(f"__sum_{c}") for c in sums),
    )
    so_far = Window.partitionBy(_CHUNK, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = {c: F.last(c, ignorenulls=True).over(so_far) for c in last} | {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in sums}
    rows = data.withColumns(local).join(F.broadcast(summary), (F.col(_CHUNK) == F.col("__at")) & (F.col(key) == F.col("__key")), "left")
    carried = {c: F.coalesce(c, f"__last_{c}") for c in last} | {c: F.col(c) + F.coalesce(f"__sum_{c}", F.lit(0)) for c in sums}
    return rows.select(*(carried[c].alias(c) if c in carried else F.col(c) for c in df.columns))


def as_of_join(rows: DataFrame, changes: DataFrame, key: str, at: str, row_id: str, changed: str, change_id: str, into: str) -> DataFrame:
    """Add ``into``, the latest change of the same key at or before each row's time, as a struct of all its columns.

    Null if there is none.  Of changes at one time the greatest ``change_id`` counts, null being
    the least.  No row is lost, and ``row_id`` must tell the rows of a key and time apart.
    """
    left = rows.select(F.col(key).alias("key"), F.col(at).alias("at"), F.lit(1).alias("kind"), F.col(row_id).alias("row"), F.lit(None).cast("bigint").alias("change"),
                       F.struct(*rows.columns).alias("own"))
    right = changes.select(F.col(key).alias("key"), F.col(changed).alias("at"), F.lit(0).alias("kind"), F.col(change_id).alias("change"), F.struct(*changes.columns).alias("latest"))
    both = left.unionByName(right, allowMissingColumns=True)
    return carry(both, "key", ["at", "kind", "change", "row"], last=["latest"]).where("kind = 1").select("own.*", F.col("latest").alias(into))


def change_periods(changes: DataFrame, key: str, changed: str, change_id: str, removed: Column, values: list[str]) -> DataFrame:
    """A history table: the values that each change set, valid from its time until the next change of its key.

    Removals end a period and start none; a change followed by another at the same time has no
    period.  ``from_id`` and ``to_id`` are the changes that start and end a period, so that
    :func:`extend_periods` can place changes that arrive later.  Changes that repeat key, time and id count once.
    """
    rows = changes.select(
        F.col(key), F.col(changed).alias("valid_from"), F.col(change_id).cast("bigint").alias("from_id"), removed.alias("removed"), F.struct(*values).alias("set")
    )
    return _periods(rows, key, values)


def _periods(rows: DataFrame, key: str, values: list[str]) -> DataFrame:
    once = rows.groupBy(key, "valid_from", "from_id").agg(F.min_by(F.struct("removed", "set"), "removed").alias("now"))
    moment = F.struct(F.col("valid_from").alias("at"), F.col("from_id").alias("id"))
    ordered = sequence_neighbours(once.withColumn("moment", moment), key, [F.col("valid_from"), F.col("from_id")], "moment")
    periods = ordered.where("not now.removed and (next_1.at is null or next_1.at > valid_from)")
    return periods.select(key, "valid_from", F.col("next_1.at").alias("valid_to"), *(F.col(f"now.set.{v}") for v in values), "from_id", F.col("next_1.id").alias("to_id"))


def extend_periods(periods: DataFrame, changes: DataFrame, key: str, changed: str, change_id: str, removed: Column, values: list[str]) -> DataFrame:
    """A history table after further changes: they end open periods, start new ones, and split old ones if they come late.

    Only keys that have changes are worked out anew.  Changes in any order, in one or
    several loads, or loaded twice, give the same table.
    """
    new = changes.select(
        F.col(key), F.col(changed).alias("valid_from"), F.col(change_id).cast("bigint").alias("from_id"), removed.alias("removed"), F.struct(*values).alias("set")
    )
    touched = new.select(key).distinct()
    old = periods.join(touched, key, "left_semi")
    starts = old.select(key, "valid_from", "from_id", F.lit(False).alias("removed"), F.struct(*values).alias("set"))
    ends = old.where("valid_to is not null").select(key, F.col("valid_to").alias("valid_from"), F.col("to_id").alias("from_id"), F.lit(True).alias("removed"), F.struct(*values).alias("set"))
    return periods.join(touched, key, "left_anti").unionByName(_periods(starts.unionByName(ends).unionByName(new), key, values))
