"""Report extract: a capped, sorted table written as CSV with a header, as a mailed report carries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def report_extract(df: DataFrame, order: list[Column], columns: dict[str, Column], limit: int = 100000, path: str | None = None) -> DataFrame:
    """The first ``limit`` rows in ``order`` with formatted ``columns`` and a ``rank`` from 1.

    ``orderBy().limit()`` runs as a top-k per task plus one merge, so no full
    sort of the input is needed.  With ``path`` the extract is also written as
    one CSV file with a header row.
    """
    top = df.orderBy(*order).limit(limit)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *[c.alias(n) for n, c in columns.items()])
    if path:
        ranked.coalesce(1).write.mode("error").option("header", "true").csv(path)
    return ranked
