"""Configured split and replace steps exposed as SQL functions.

Each function is a SQL-defined temporary function whose body is the same
native expression the step uses, so calls stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_TRIM = "regexp_replace({0}, '^[\\\\x00-\\\\x20]+|[\\\\x00-\\\\x20]+$', '')"


def _q(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_split_function(spark: SparkSession, name: str, fields: list[str], separator: str = " ") -> None:
    """``name(s)`` returns a struct of the split step's trimmed, padded parts (NULL for NULL)."""
    parts = ", ".join(
        f"{_q(f)}, coalesce({_TRIM.format(f'get(split(s, {_q(separator)}), {i})')}, '')" for i, f in enumerate(fields)
    )
    fields_ddl = ", ".join(f"{f}: STRING" for f in fields)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRUCT<{fields_ddl}> "
        f"RETURN CASE WHEN s IS NULL THEN NULL ELSE named_struct({parts}) END"
    )


def register_replace_function(spark: SparkSession, name: str, pattern: str, replacement: str, is_regex: bool = False) -> None:
    """``name(s)`` applies the replace step (every occurrence) to ``s``."""
    body = f"regexp_replace(s, {_q(pattern)}, {_q(replacement)})" if is_regex else f"replace(s, {_q(pattern)}, {_q(replacement)})"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN {body}")


def register_uuid_function(spark: SparkSession, name: str = "prefixed_uuid", prefix: str = "") -> None:
    """``name()`` returns the prefix plus a random UUID."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() RETURNS STRING RETURN concat({_q(prefix)}, uuid())")
