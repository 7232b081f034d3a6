"""Split a text field into named parts (columns, a map, or a struct)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyor.functions.text import split_limited, split_padded


def _fields(fields) -> list[str]:
    return [f.strip() for f in fields.split(",")] if isinstance(fields, str) else list(fields)


def split_columns(df: DataFrame, fields, separator: str = " ", source_field: str = "raw_message") -> DataFrame:
    """Split ``source_field`` on a regex separator into one text column per field.

    Parts are trimmed of characters up to U+0020, missing parts are "", extra
    parts are dropped.  Input columns are kept; a field named like an input
    column overwrites it.  NULL input gives NULL parts.
    """
    names = _fields(fields)
    parts = split_padded(source_field, separator, len(names))
    return df.withColumns(dict(zip(names, parts)))


def split_map(
    df: DataFrame, fields, target_field: str, separator: str = " ", source_field: str = "raw_message"
) -> DataFrame:
    """The same parts as :func:`split_columns`, as one ``map<string,string>`` column."""
    names = _fields(fields)
    parts = split_padded(source_field, separator, len(names))
    value = F.when(
        F.col(source_field).isNotNull(),
        F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*parts)),
    )
    return df.withColumn(target_field, value)


def split_struct(
    df: DataFrame, fields, target_field: str, separator: str = ",", source_field: str = "raw_message"
) -> DataFrame:
    """Split into at most N untrimmed parts, the last keeping the remainder, as one struct.

    Missing parts are NULL.
    """
    names = _fields(fields)
    parts = split_limited(source_field, separator, len(names))
    value = F.when(F.col(source_field).isNotNull(), F.struct(*[p.alias(n) for n, p in zip(names, parts)]))
    return df.withColumn(target_field, value)
