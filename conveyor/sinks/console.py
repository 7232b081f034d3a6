"""Console sink: preview rows as a grid or JSON lines, or print the schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def console_preview(df: DataFrame, limit: int = 100, serializer: str = "plain", out=print) -> DataFrame:
    """Print a preview and return the previewed rows as a DataFrame.

    ``limit`` -1 shows all rows and 0 none.  ``serializer`` is ``plain`` (a grid),
    ``json`` (one JSON object per line) or ``schema`` (the schema only).  Only
    the previewed rows reach the driver; -1 is meant for small tables.
    """
    if serializer not in ("plain", "json", "schema"):
        raise ValueError("serializer must be plain, json or schema")
    rows = df if limit < 0 else df.limit(limit)
    if serializer == "schema":
        out(df.schema.treeString())
        return rows
    if limit == 0:
        return rows
    if serializer == "json":
        for (line,) in rows.select(F.to_json(F.struct("*"))).toLocalIterator():
            out(line)
    else:
        n = 2**31 - 1 if limit < 0 else limit
        rows.show(n, truncate=20)
    return rows
