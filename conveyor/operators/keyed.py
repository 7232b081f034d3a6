"""Keyed writes: reduce a change feed to one row per key and merge it into a keyed table.

All merges are set-based joins of the target with the reduced changes.  The
reduction is an aggregation (``max_by`` over a (time, id) order), so Spark
combines each task's rows map-side and a key with a huge number of changes
collapses to one row before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class KeyConflict(RuntimeError):
    """An insert-only write met keys that already exist in the target."""


def latest_per_key(changes: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per ``key``: the ``values`` of the change greatest in ``order`` (e.g. time, then id)."""
    best = F.max_by(F.struct(*[F.col(v) for v in values + order]), F.struct(*[F.col(o) for o in order]))
    return changes.groupBy(key).agg(best.alias("__best")).select(key, *[F.col(f"__best.{c}").alias(c) for c in values + order])


def upsert(target: DataFrame, incoming: DataFrame, key: str, delete: Column | None = None) -> DataFrame:
    """Insert or overwrite every column by key; rows where ``delete`` holds remove the key."""
    cols = target.columns
    kept = target.join(incoming.select(key), key, "left_anti")
    new = incoming.where(~delete) if delete is not None else incoming
    return kept.unionByName(new.select(*cols))


def update_only(target: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Existing keys take incoming values; new keys are ignored."""
    cols = target.columns
    changed = incoming.join(target.select(key), key, "left_semi")
    return target.join(incoming.select(key), key, "left_anti").unionByName(changed.select(*cols))


def insert_ignore(target: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """New keys are added; existing rows stay unchanged."""
    return target.unionByName(incoming.join(target.select(key), key, "left_anti").select(*target.columns))


def insert_only(target: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Add incoming rows; raise :class:`KeyConflict` if any incoming key already exists."""
    clash = incoming.join(target.select(key), key, "left_semi").limit(1).count()
    if clash:
        raise KeyConflict("insert mode: incoming keys already exist in the target")
    return target.unionByName(incoming.select(*target.columns))


KEYED_MODES = {"insert": insert_only, "update": update_only, "upsert": upsert, "insert_ignore": insert_ignore}


def keep_old_on_null(target: DataFrame, incoming: DataFrame, key: str, values: list[str], set_cols: dict[str, Column] | None = None) -> DataFrame:
    """Upsert where each value keeps the stored one when the incoming value is NULL.

    New keys are inserted with the incoming values as they are.  ``set_cols``
    are further columns always taken from the incoming row (e.g. a timestamp).
    """
    cols = target.columns
    t = target.alias("t")
    i = incoming.alias("i")
    j = t.join(i, F.col(f"t.{key}") == F.col(f"i.{key}"), "full_outer")
    out = []
    for c in cols:
        if c == key:
            out.append(F.coalesce(F.col(f"i.{key}"), F.col(f"t.{key}")).alias(key))
        elif c in values:
            out.append(F.when(F.col(f"i.{key}").isNull(), F.col(f"t.{c}")).otherwise(F.coalesce(F.col(f"i.{c}"), F.col(f"t.{c}"))).alias(c))
        elif set_cols and c in set_cols:
            out.append(F.when(F.col(f"i.{key}").isNull(), F.col(f"t.{c}")).otherwise(set_cols[c]).alias(c))
        else:
            out.append(F.when(F.col(f"i.{key}").isNull(), F.col(f"t.{c}")).otherwise(F.col(f"i.{c}")).alias(c))
    return j.select(*out)


def strict_sum(c: str) -> Column:
    """Sum that is NULL as soon as one input is NULL (``old + new`` semantics, unlike SQL ``sum``)."""
    return F.when(F.count(F.when(F.col(c).isNull(), 1)) > 0, F.lit(None)).otherwise(F.sum(c))


def increment(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    counters: list[str],
    order: list[str],
    latest_values: list[str],
    set_cols: dict[str, str] | None = None,
) -> DataFrame:
    """Counter columns become stored value + sum of changes (NULL if any side is NULL).

    Other ``latest_values`` come from the latest change; ``set_cols`` map target
    columns to a change column of the latest change (e.g. ``updated_at`` from
    ``changed_at``).  Keys only in the changes are inserted with the sums.
    """
    set_cols = set_cols or {}
    best = F.max_by(F.struct(*[F.col(v) for v in latest_values + list(set_cols.values())]), F.struct(*[F.col(o) for o in order]))
    agg = changes.groupBy(key).agg(*[strict_sum(c).alias(c) for c in counters], best.alias("__best"))
    t = target.alias("t")
    a = agg.alias("a")
    j = t.join(a, F.col(f"t.{key}") == F.col(f"a.{key}"), "full_outer")
    has_change = F.col(f"a.{key}").isNotNull()
    out = []
    for c in target.columns:
        if c == key:
            out.append(F.coalesce(F.col(f"a.{key}"), F.col(f"t.{key}")).alias(key))
        elif c in counters:
            stored = F.col(f"t.{c}")
            added = F.col(f"a.{c}")
            in_target = F.col(f"t.{key}").isNotNull()
            value = F.when(~has_change, stored).when(in_target, stored + added).otherwise(added)
            out.append(value.cast(target.schema[c].dataType).alias(c))
        elif c in latest_values:
            out.append(F.when(has_change, F.col(f"__best.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in set_cols:
            out.append(F.when(has_change, F.col(f"__best.{set_cols[c]}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return j.select(*out)
