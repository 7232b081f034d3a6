import json

from pyspark.sql import functions as F

from conveyor.jobs import history, messages, star
from conveyor.sinks.star import load_star
from tests.oracle import assert_matches


def test_days_are_closed_as_they_were(spark, odd):
    assert_matches(history.account_daily_close(spark, odd), odd, history.ACCOUNT_DAILY_CLOSE_SQL)


def test_figures_are_those_of_each_report_day(spark, odd):
    assert_matches(messages.event_day_figures_as_published(spark, odd), odd, messages.EVENT_DAY_FIGURES_SQL)


def test_star_schema(spark, odd):
    assert_matches(star.orders_star_schema_load(spark, odd), odd, star.ORDERS_STAR_SCHEMA_SQL)


def test_later_loads_renumber_nothing_and_can_be_repeated(spark, tmp_out):
    rows = spark.createDataFrame([("a", "1", "x"), ("b", "1", None), ("c", "2", "b"), ("d", "2", "a"), ("e", "2", "x")], "id string, day string, city string")
    for day in ("1", "2", "2"):
        load_star(rows.where(F.col("day") == day), {"town": "city"}, "day", ["id"], tmp_out)
    facts = spark.read.parquet(f"{tmp_out}/facts").collect()
    assert sorted((r.id, r.town_key) for r in facts) == [("a", 1), ("b", 0), ("c", 3), ("d", 2), ("e", 1)]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{tmp_out}/town").collect()) == [(1, "x"), (2, "a"), (3, "b")]


def test_fields_of_one_object():
    assert messages.json_fields('{"a": {"b": [1, "x", [null]]}, "a.b": true, "": {"": 1}, "c": 1, "c": {}}') == {
        ("a", "object"), ("a.b", "array"), ("a.b[]", "number"), ("a.b[]", "string"), ("a.b[]", "array"), ("a.b[][]", "null"),
        ("a.b", "boolean"), ("", "object"), (".", "number"), ("c", "object"),
    }


def walk(value, path=None):
    """Paths and types, found by recursion."""
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    found = set() if path is None else {(path, kinds.get(type(value), "number"))}
    if isinstance(value, dict):
        return found.union(*(walk(x, k if path is None else f"{path}.{k}") for k, x in value.items()))
    return found.union(*(walk(x, f"{path}[]") for x in value)) if isinstance(value, list) else found


def test_field_inventory(spark, odd):
    seen: dict[tuple, list] = {}
    for r in spark.read.parquet(f"{odd}/topic_messages.parquet").distinct().collect():
        try:
            value = json.loads(r.raw_message or "")
        except ValueError:
            continue
        for field in walk(value) if isinstance(value, dict) else ():
            seen.setdefault((r.topic, *field), []).append(r.broker_ts)
    got = messages.json_field_inventory(spark, odd).collect()
    assert len(got) == len(seen)
    assert {tuple(r) for r in got} == {(*k, len(v), min(v), max(v)) for k, v in seen.items()}
