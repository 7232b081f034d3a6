"""Dirty values give NULL or a reject, never a failed job; rows here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conveyor.functions.json import is_json_object
from conveyor.operators.windows import sequence_neighbours
from conveyor.sinks.stores import LoadError, load_checked


def test_short_batches_are_loaded_once_more(spark, tmp_out):
    rows = spark.range(23).select(F.col("id").cast("string").alias("v")).repartition(2)

    def losing(times):
        left = [times]

        def write(batch, path, size):
            left[0] -= 1
            (batch.where("v <> '7'") if left[0] >= 0 else batch).write.parquet(path)

        return write

    whole = [str(i) for i in range(23)]
    assert sorted(r.v for r in load_checked(rows, f"{tmp_out}/a", 5).collect()) == sorted(whole)
    assert sorted(r.v for r in load_checked(rows, f"{tmp_out}/b", 5, write=losing(1)).collect()) == sorted(whole)
    with pytest.raises(LoadError):
        load_checked(rows, f"{tmp_out}/c", 5, write=losing(2))


def test_one_hot_key_over_many_chunks(spark):
    """More chunks than rows looked back at; the result equals a plain scan."""
    df = spark.range(300).select(F.lit("hot").alias("k"), F.col("id"), (F.col("id") * 2).alias("v"))
    out = {r.id: r for r in sequence_neighbours(df, "k", [F.col("id")], "v", chunks=40, lookback=2).collect()}
    for i in range(300):
        assert (out[i].seq, out[i].prev_1, out[i].prev_2) == (i + 1, 2 * i - 2 if i else None, 2 * i - 4 if i > 1 else None)


def test_only_one_json_object_counts_as_one(spark):
    """Payloads made up for the test; a parser that stops after the first value would take most of them."""
    good = ['{"a":1}', ' \t{"a":1}\r\n', '{"a":1,"a":2}', "{}", '{"a":[{"b":null}]}']
    bad = ['{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1}x', "{'a':1}", '{"a":1', "[1]", "1", "null", "", "  ", '{"a":1}]', '{"a":1}],[{"b":2}', None]
    df = spark.createDataFrame([(t, t in good) for t in good + bad], "t string, good boolean")
    assert df.where(is_json_object("t") != F.col("good")).collect() == []
