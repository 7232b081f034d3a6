"""Stores that take a load as a whole, and stores of sorted cells."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conveyor.jobs import specs
from conveyor.jobs.messages import user_messages_bulk_load
from conveyor.plans.job import run_job
from conveyor.sinks.cells import load_cells, numbered_cells
from conveyor.sinks.loads import WholeLoads, read_loads
from conveyor.sources.row_ranges import RowRanges
from tests.oracle import assert_matches, duck, spark_rows


def test_orders_are_loaded_as_a_whole_or_not_at_all(spark, odd):
    assert_matches(specs.custom_store_load_all_or_nothing(spark, odd), odd, specs.CUSTOM_STORE_LOAD_SQL)


def test_a_failed_task_leaves_no_rows(spark, tmp_out):
    rows = spark.range(0, 1000, 1, 4)
    spark.dataSource.register(WholeLoads)
    rows.write.format("whole_loads").mode("append").save(f"{tmp_out}/store")
    broken = rows.select(F.when(F.col("id") == 900, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")).cast("bigint").alias("id"))
    with pytest.raises(PySparkException):
        broken.write.format("whole_loads").mode("append").save(f"{tmp_out}/store")
    held = read_loads(spark, f"{tmp_out}/store", rows.schema)
    assert held.count() == held.distinct().count() == 1000
    rows.where("id < 0").write.format("whole_loads").mode("append").save(f"{tmp_out}/store")
    assert read_loads(spark, f"{tmp_out}/store", rows.schema).count() == 1000
    assert read_loads(spark, f"{tmp_out}/none", rows.schema).count() == 0


def test_files_are_read_in_parts_that_cover_them_once(spark, odd, tmp_out):
    rows = spark.range(0, 1003, 1, 3)
    rows.write.option("parquet.block.size", 1024).parquet(f"{tmp_out}/rows")
    spark.dataSource.register(RowRanges)
    for parts in (1, 4, 30):
        found = spark.read.format("row_ranges").option("parts", parts).load(f"{tmp_out}/rows")
        assert found.rdd.getNumPartitions() == 3 * parts
        assert sorted(r.id for r in found.collect()) == [*range(1003)]
    spec = {"source": [{"plugin": "ROW_ranges", "path": f"{odd}/user_accounts.parquet"}], "sink": [{"plugin": "memory", "name": "read_in_parts"}]}
    assert spark_rows(run_job(spark, spec).last) == spark_rows(spark.read.parquet(f"{odd}/user_accounts.parquet"))


def in_order(rows, most):
    rows = sorted(rows, key=lambda r: (r.file_no, r.position))
    names = [(r.row_key.encode(), r.qualifier.encode()) for r in rows]
    assert all(a < b for a, b in zip(names, names[1:]))
    assert max(r.position for r in rows) <= most
    places = [(r.file_no, r.position) for r in rows]
    assert places[0] == (1, 1)
    assert all(b in ((a[0], a[1] + 1), (a[0] + 1, 1)) for a, b in zip(places, places[1:]))


def test_messages_lie_in_sorted_files(spark, odd):
    for most in (100, 100_000):
        rows = user_messages_bulk_load(spark, odd, most).collect()
        in_order(rows, most)
        want = duck(odd).execute("SELECT DISTINCT msg_key, concat_ws('/', topic, kafka_partition, msg_offset), raw_message FROM topic_messages WHERE msg_key IS NOT NULL AND raw_message IS NOT NULL").fetchall()
        assert sorted((r.row_key, r.qualifier, r.value) for r in rows) == sorted(want)


def test_append_keeps_other_cells_and_overwrite_keeps_none(spark, tmp_out):
    def cells(low, high, value):
        return spark.range(low, high).select(F.lit("hot").alias("row_key"), F.format_string("%03d", "id").alias("qualifier"), F.lit(value).alias("value"))

    table = f"cells_{abs(hash(tmp_out))}"
    load_cells(cells(0, 50, "old"), table, f"{tmp_out}/store", most_cells=7)
    before = spark.table(table)
    load_cells(cells(40, 60, "new"), table, f"{tmp_out}/store", most_cells=7)
    rows = numbered_cells(spark, table).collect()
    in_order(rows, 7)
    assert {int(r.qualifier): r.value for r in rows} == {i: "old" if i < 40 else "new" for i in range(60)}
    assert before.where("value = 'new'").isEmpty()
    load_cells(cells(90, 95, "last"), table, f"{tmp_out}/store", "overwrite", 7)
    assert {int(r.qualifier) for r in numbered_cells(spark, table).collect()} == {*range(90, 95)}
    with pytest.raises(ValueError):
        load_cells(cells(0, 1, "x"), table, f"{tmp_out}/store", "replace")
