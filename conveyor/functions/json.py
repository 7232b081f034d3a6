"""JSON column expressions built on Spark's native JSON functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from conveyor.functions.text import col_of


END = "end of the text"


def is_json_value(c: Column | str) -> Column:
    """True when the text is exactly one JSON value, with nothing but white space around it; false for NULL.

    Spark's parser ignores what follows a complete value.  So the text is parsed as the
    first element of an array, and must be followed by the second.
    """
    array = F.try_parse_json(F.concat(F.lit("["), col_of(c), F.lit(f',"{END}"]')))
    return F.coalesce(F.try_variant_get(array, "$[1]", "string") == END, F.lit(False))


def is_json_object(c: Column | str) -> Column:
    """True when the text is one JSON object, false for arrays, scalars, several values and broken text, NULL included."""
    return F.coalesce(col_of(c).rlike(r"^[ \t\r\n]*\{"), F.lit(False)) & is_json_value(c)


def parse_object(c: Column | str, schema: str) -> Column:
    """Parse a JSON object with a declared schema; a value of the wrong JSON type is NULL in that field."""
    return F.from_json(col_of(c), schema)


def to_json_keep_nulls(c: Column) -> Column:
    """Serialise a struct keeping NULL members as JSON null."""
    return F.to_json(c, {"ignoreNullFields": "false"})
