"""Join of points in time to the ranges that hold them, for two large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP = 3


def range_join(points: DataFrame, ranges: DataFrame, at: str, start: str, end: str, keys: list[str] = ()) -> DataFrame:
    """Every pair of a point and a range with equal ``keys`` and ``start <= at < end``; a null end is never reached.

    ``at``, ``start`` and ``end`` are timestamps or whole numbers.  A range is cut at the multiples of a bin width that
    suits its own length, a power of eight, into nine pieces at most; points look up one bin for
    each width in use.  So only rows of overlapping bins meet, and a busy key is split by its bins.  Columns of both tables
    are returned, the keys once; other names must differ.
    """

    def number(df: DataFrame, column: str):
        return F.unix_micros(column) if dict(df.dtypes)[column].startswith("timestamp") else F.col(column).cast("bigint")

    newest = points.agg(F.max(number(points, at))).first()[0]
    low, high = number(ranges, start), F.least(F.coalesce(number(ranges, end) - 1, F.lit(newest)), F.lit(newest))
    held = ranges.withColumns({"__low": low, "__high": high}).where("__low <= __high")
    level = F.ceil(F.log2((F.col("__high") - F.col("__low") + 1).cast("double")) / STEP).cast("int")
    held = held.withColumn("__level", F.greatest(level - 1, F.lit(0)))
    levels = [row[0] for row in held.select("__level").distinct().collect()]  # 21 at most
    bins = F.sequence(F.expr(f"shiftright(__low, __level * {STEP})"), F.expr(f"shiftright(__high, __level * {STEP})"))
    held = held.withColumn("__bin", F.explode(bins))
    places = points.withColumn("__at", number(points, at)).withColumn("__level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    places = places.withColumn("__bin", F.expr(f"shiftright(__at, __level * {STEP})"))
    found = places.join(held, [*keys, "__level", "__bin"]).where("__at between __low and __high")
    return found.drop("__at", "__level", "__bin", "__low", "__high")
