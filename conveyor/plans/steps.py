"""Built-in steps available to job specifications, registered by name."""

from __future__ import annotations

from pyspark.sql import functions as F

from conveyor.operators.json import json_flatten, json_nested, json_records, json_sample_schema
from conveyor.operators.replace import replace
from conveyor.operators.shaping import conform, route_shards
from conveyor.operators.split import split_columns, split_map, split_struct
from conveyor.operators.sql import sql_transform
from conveyor.operators.uuid import add_prefixed_uuid
from conveyor.plans.job import register_data_source, register_step
from conveyor.sinks.catalog import insert_sql, save_table
from conveyor.sinks.console import console_preview
from conveyor.sinks.files import write_files
from conveyor.sinks.keyed import write_keyed
from conveyor.sources.files import read_files
from conveyor.sources.row_ranges import RowRanges
from conveyor.sources.tables import read_table


def _file_source(spark, o):
    return read_files(spark, o["path"], o.get("format", "json"), o.get("schema"), o.get("options"))


def _table_source(spark, o):
    return read_table(spark, o["base_dir"], o["table"]) if o.get("base_dir") else spark.table(o["table"])


def _hive_source(spark, o):
    return spark.sql(o["pre_sql"])


def _inline_source(spark, o):
    from conveyor.sources.generators import inline_rows

    return inline_rows(spark, o["rows"])


def _mock_source(spark, o):
    from conveyor.sources.generators import mock_rows

    return mock_rows(spark, o["mock_data_schema"], int(o.get("mock_data_size", 300)), int(o.get("seed", 0)))


def _split(spark, df, o):
    sep = o.get("separator", o.get("delimiter", " "))
    src = o.get("source_field", "raw_message")
    if o.get("target_field") and o["target_field"] != "__root__":
        return split_map(df, o["fields"], o["target_field"], sep, src)
    return split_columns(df, o["fields"], sep, src)


def _json(spark, df, o):
    src = o.get("source_field", "raw_message")
    target = o.get("target_field", "__root__")
    if o.get("samples"):
        return json_sample_schema(df, src, o["samples"])
    if target != "__root__":
        return json_nested(df, src, target, o["schema"])
    if src == "raw_message":
        return json_records(df, src, o.get("schema"))
    return json_flatten(df, src, o.get("schema"))


def _replace(spark, df, o):
    return replace(df, o["fields"], o["pattern"], o["replacement"], o.get("source_field", "raw_message"),
                   bool(o.get("is_regex", False)), bool(o.get("replace_first", False)))


def _uuid(spark, df, o):
    return add_prefixed_uuid(df, o.get("fields", "uuid"), o.get("prefix", ""))


def _sql(spark, df, o):
    return sql_transform(spark, o["sql"])


def _file_sink(spark, df, o):
    return write_files(df, o["path"], o.get("serializer", o.get("format", "json")), o.get("save_mode", "error"),
                       o.get("partition_by"), o.get("options"), o.get("parallelism"), path_time_format=o.get("path_time_format", "yyyyMMddHHmmss"))


def _console_sink(spark, df, o):
    return console_preview(df, int(o.get("limit", 100)), o.get("serializer", "plain"))


def _hive_sink(spark, df, o):
    if o.get("sql"):
        return insert_sql(spark, o["sql"])
    return save_table(df, o["result_table_name_sink"] if o.get("result_table_name_sink") else o["table"], o.get("save_mode", "error"),
                      o.get("partition_by"), o.get("sink_columns"), o.get("path"))


def _memory_sink(spark, df, o):
    """Keep the table as a named temp view (for tests and chaining jobs)."""
    df.createOrReplaceTempView(o["name"])
    return df


register_step("source", "file", _file_source, ["path"])
for _fmt in ("parquet", "orc", "json", "csv", "text"):
    register_step("source", _fmt, lambda spark, o, f=_fmt: read_files(spark, o["path"], f, o.get("schema"), o.get("options")), ["path"])
register_step("source", "table", _table_source, ["table"])
register_step("source", "hive", _hive_source, ["pre_sql"])
register_step("source", "fake", _inline_source)
register_step("source", "mock", _mock_source)
register_step("transform", "split", _split, ["fields"])
register_step("transform", "split_struct", lambda spark, df, o: split_struct(df, o["fields"], o["target_field"], o.get("separator", ","), o.get("source_field", "raw_message")), ["fields", "target_field"])
register_step("transform", "select", lambda spark, df, o: df.selectExpr(*o["expressions"]), ["expressions"])
register_step("transform", "conform", lambda spark, df, o: conform(df, [*o["columns"].items()], keep=tuple(o.get("keep", ()))), ["columns"])
register_step("transform", "shard", lambda spark, df, o: route_shards(df, o["weights"], o.get("sharding_key")), ["weights"])
register_step("transform", "json", _json)
register_step("transform", "replace", _replace, ["fields", "pattern", "replacement"])
register_step("transform", "uuid", _uuid)
register_step("transform", "sql", _sql, ["sql"])
register_step("transform", "filter", lambda spark, df, o: df.where(F.expr(o["condition"])), ["condition"])
register_step("sink", "file", _file_sink, ["path"])
register_step("sink", "console", _console_sink)
register_step("sink", "hive", _hive_sink)
register_step("sink", "keyed_table", lambda spark, df, o: write_keyed(df, o["table"], o["keys"], o["path"]), ["table", "keys", "path"])
register_step("sink", "memory", _memory_sink, ["name"])
register_data_source(RowRanges)
