import time

from conveyor.sources.generators import mock_rows, sequence_rows
from conveyor.streaming.sources import generated_lines, generated_rows


def test_mock_rows_repeatable_and_in_range(spark):
    names = ["one", "two"]
    schema = [{"name": "name", "type": "string", "mock_config": {"seeds": names}}, {"name": "age", "type": "int", "mock_config": {"int_range": [1, 100]}}]
    a = mock_rows(spark, schema, size=300, seed=3)
    b = mock_rows(spark, schema, size=300, seed=3).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert len(rows) == 300 and all(1 <= r.age <= 100 and r.name in names for r in rows)
    seq = sequence_rows(spark, 1, 10, {"n": {"kind": "sequence"}, "r": {"min": 5, "max": 6}}).collect()
    assert [r.n for r in sorted(seq)] == list(range(1, 11)) and all(5 <= r.r <= 6 for r in seq)


def test_generated_streams_emit_configured_values(spark):
    lines = ["alpha", "beta", "gamma"]
    for name, stream, check in (
        ("gen_lines", generated_lines(spark, lines, rows_per_second=100), lambda r: r.raw_message in lines),
        ("gen_rows", generated_rows(spark, [{"name": "age", "type": "int", "mock_config": {"int_range": [1, 9]}}], 100), lambda r: 1 <= r.age <= 9),
    ):
        q = stream.writeStream.format("memory").queryName(name).trigger(processingTime="500 milliseconds").start()
        try:
            deadline = time.time() + 30
            while time.time() < deadline and spark.table(name).count() == 0:
                time.sleep(0.5)
        finally:
            q.stop()
        rows = spark.table(name).collect()
        assert rows and all(check(r) for r in rows)
