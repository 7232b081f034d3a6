import re

import pytest
from pyspark.sql import functions as F

from conveyor.operators.replace import replace
from conveyor.operators.split import split_columns, split_map, split_struct
from conveyor.operators.uuid import add_prefixed_uuid
from conveyor.sinks.stores import LoadError, load_in_batches


def one(spark, value, schema="raw_message string"):
    return spark.createDataFrame([(value,)], schema)


@pytest.mark.parametrize(
    "text,pattern,repl,is_regex,first,want",
    [
        ("foo", "o", "e", False, False, "fee"),
        ("foo", "o", "e", False, True, "feo"),
        ("hello world", "([^ ]*) ([^ ]*)", "$2", True, False, "world"),
        ("hello world", "([^ ]*)", "$1", True, True, "hello world"),
        ("a1 b2", "([a-z])(\\d)", "$2$1", True, True, "1a b2"),
        ("2024-03-01 x 2024-04-02", "([0-9]{4})-([0-9]{2})-([0-9]{2})", "$3/$2/$1", True, True, "01/03/2024 x 2024-04-02"),
        ("aa bb", "(a)\\1", "<$1>", True, True, "<a> bb"),
        ("no match", ",", " | ", False, True, "no match"),
        (None, "o", "e", True, True, None),
    ],
)
def test_replace_cases(spark, text, pattern, repl, is_regex, first, want):
    df = replace(one(spark, text), "out", pattern, repl, is_regex=is_regex, replace_first=first)
    assert df.first().out == want


def test_split_cases(spark):
    df = split_columns(one(spark, "a, b ,c"), ["x", "y"], ",")
    r = df.first()
    assert (r.x, r.y) == ("a", "b")
    r = split_columns(one(spark, "a"), ["x", "y", "z"], ",").first()
    assert (r.x, r.y, r.z) == ("a", "", "")
    r = split_struct(one(spark, "a, b ,c"), ["x", "y"], "s", ",").first().s
    assert (r.x, r.y) == ("a", " b ,c")
    r = split_struct(one(spark, "a"), ["x", "y", "z"], "s", ",").first().s
    assert (r.x, r.y, r.z) == ("a", None, None)
    m = split_map(one(spark, "p;q"), ["k1", "k2", "k3"], "m", ";").first().m
    assert m == {"k1": "p", "k2": "q", "k3": ""}
    assert split_columns(one(spark, None), ["x"], ",").first().x is None
    # Tabs and control characters are trimmed like spaces.
    assert split_columns(one(spark, "\ta\r ; b"), ["x", "y"], ";").first().x == "a"


def test_uuid_prefix_and_length(spark):
    rows = add_prefixed_uuid(spark.range(50), "u", "").collect() + add_prefixed_uuid(spark.range(50), "u", "u").collect()
    assert {len(r.u) for r in rows[:50]} == {36} and {len(r.u) for r in rows[50:]} == {37}
    assert all(re.fullmatch(r"u?[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", r.u) for r in rows)


def test_batched_load_checks_counts(spark):
    df = spark.range(12).select(F.col("id").cast("string").alias("v")).coalesce(1)
    load_in_batches(df, "v", lambda b: len(b), batch_size=5)
    with pytest.raises(Exception) as err:
        load_in_batches(df, "v", lambda b: len(b) - 1, batch_size=5)
    assert "LoadError" in str(err.value) or isinstance(err.value, LoadError)
