"""Rewrite a text field by literal or regex replacement, every match or the first only."""

from __future__ import annotations

from pyspark.sql import DataFrame

from conveyor.functions.text import (
    replace_all_literal,
    replace_all_regex,
    replace_first_literal,
    replace_first_regex,
)


def replace_expr(source_field: str, pattern: str, replacement: str, is_regex: bool = False, replace_first: bool = False):
    if is_regex:
        fn = replace_first_regex if replace_first else replace_all_regex
    else:
        fn = replace_first_literal if replace_first else replace_all_literal
    return fn(source_field, pattern, replacement)


def replace(
    df: DataFrame,
    fields: str,
    pattern: str,
    replacement: str,
    source_field: str = "raw_message",
    is_regex: bool = False,
    replace_first: bool = False,
) -> DataFrame:
    """Write the rewritten ``source_field`` into the column ``fields``; NULL in gives NULL out."""
    return df.withColumn(fields, replace_expr(source_field, pattern, replacement, is_regex, replace_first))
