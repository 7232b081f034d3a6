"""Generated sources: inline rows and a typed mock-data generator.

Generated values are derived from the row id and a seed with hash functions,
so they are the same whatever the partitioning and on every recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

def inline_rows(spark: SparkSession, rows: list[str]) -> DataFrame:
    """The given lines as a ``raw_message`` table."""
    return spark.createDataFrame([(r,) for r in rows], "raw_message string")


def _unit(seed: int, name: str) -> Column:
    """A value in [0, 1) from the row id, the seed and the column name."""
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(name))
    return (F.pmod(h, F.lit(1 << 30)) / float(1 << 30))


def _column(spec: dict, seed: int) -> Column:
    name = spec["name"]
    typ = spec.get("type", "string").lower()
    cfg = spec.get("mock_config", {}) or {}
    u = _unit(seed, name)
    if cfg.get("seeds"):
        seeds = cfg["seeds"]
        return F.element_at(F.array(*[F.lit(s) for s in seeds]), (F.floor(u * len(seeds)) + 1).cast("int")).cast(typ if typ != "varchar" else "string")
    if typ in ("int", "integer", "bigint", "long", "short", "smallint", "tinyint", "byte"):
        lo, hi = cfg.get("int_range", cfg.get("long_range", [0, 100]))
        return (F.floor(u * (hi - lo + 1)) + lo).cast({"integer": "int", "long": "bigint", "short": "smallint", "byte": "tinyint"}.get(typ, typ))
    if typ in ("double", "float"):
        lo, hi = cfg.get("double_range", cfg.get("float_range", [0.0, 1.0]))
        return (u * (hi - lo) + lo).cast(typ)
    if typ.startswith("decimal"):
        lo, hi = cfg.get("bigdecimal_range", [0, 100])
        scale = int(cfg.get("bigdecimal_scale", 2))
        return (u * (hi - lo) + lo).cast(f"decimal(38,{scale})")
    if typ == "boolean":
        return u < 0.5
    if typ in ("date", "timestamp"):
        start, end = cfg.get("date_range", ["2024-01-01", "2024-12-31"])
        secs = F.unix_timestamp(F.lit(start).cast("timestamp")) + F.floor(u * (F.unix_timestamp(F.lit(end).cast("timestamp")) - F.unix_timestamp(F.lit(start).cast("timestamp"))))
        ts = F.timestamp_seconds(secs)
        return ts.cast("date") if typ == "date" else ts
    if typ.endswith("[]"):
        inner = typ[:-2]
        size = int(cfg.get("array_size", 3))
        return F.array(*[_column({"name": f"{name}_{i}", "type": inner, "mock_config": cfg}, seed) for i in range(size)])
    length = int(cfg.get("string_size", 8))
    return F.substring(F.sha2(F.concat_ws(":", F.col("id").cast("string"), F.lit(seed), F.lit(name)), 256), 1, length)


def mock_rows(spark: SparkSession, schema: list[dict], size: int = 300, seed: int = 0) -> DataFrame:
    """``size`` generated rows following ``[{name, type, mock_config}]``."""
    base = spark.range(size)
    return base.select(*[_column(s, seed).alias(s["name"]) for s in schema])


def sequence_rows(spark: SparkSession, start: int, end: int, columns: dict[str, dict] | None = None, seed: int = 0) -> DataFrame:
    """Rows for ids ``start..end`` with sequence and min/max random columns (``{name: {kind, min, max}}``)."""
    base = spark.range(start, end + 1).withColumnRenamed("id", "id")
    cols = []
    for name, c in (columns or {}).items():
        if c.get("kind", "random") == "sequence":
            cols.append(F.col("id").alias(name))
        else:
            lo, hi = c.get("min", 0), c.get("max", 100)
            cols.append((F.floor(_unit(seed, name) * (hi - lo + 1)) + lo).cast("bigint").alias(name))
    return base.select("id", *cols)
