"""Jobs over profile documents of the message topic table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.functions.json import is_json_object
from conveyor.operators.json import json_nested, json_records
from conveyor.sources.schemas import declared_schema
from conveyor.sources.tables import read_table

PROFILE_SCHEMA = "uid bigint, name string, age string, addrs struct<country: string, city: string>"


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_messages").where(F.col("topic") == "profile_docs")


def profile_docs_json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the raw profile table by records parsed with a declared schema.

    A payload that is not a JSON object, blank ones included, gives a row with
    ``_corrupt_record``; NULL payloads give none.
    """
    raw = _profiles(spark, base_dir).where("raw_message IS NOT NULL").select("raw_message")
    ok = is_json_object("raw_message")
    parsed = raw.select("raw_message", ok.alias("ok"), F.from_json("raw_message", PROFILE_RECORD_SCHEMA).alias("r"))
    fields = [F.when(F.col("ok"), F.col(f"r.{name}")).alias(name) for name in ("uid", "name", "age", "addrs")]
    return parsed.select(*fields, F.when(~F.col("ok"), F.col("raw_message")).alias("_corrupt_record"))


PROFILE_RECORD_SCHEMA = "uid bigint, name string, age string, addrs struct<city: string, country: string>"


def profile_docs_json_nested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each profile payload parsed into one struct column ``doc`` beside the raw message."""
    msgs = _profiles(spark, base_dir).select("kafka_partition", "msg_offset", "raw_message")
    return json_nested(msgs, "raw_message", "doc", PROFILE_SCHEMA)


def profile_docs_declared_schema_read(spark: SparkSession, base_dir: str, schema=None) -> DataFrame:
    """Read profile payloads as JSON lines with a declared schema; ill-typed values become NULL.

    An unknown type name in the declaration raises before any row is read.
    """
    decl = schema or {"uid": "bigint", "name": "string", "age": "int", "addrs": {"country": "string", "city": "string"}}
    st = declared_schema(decl)
    msgs = _profiles(spark, base_dir).where(F.col("raw_message").isNotNull())
    return msgs.select(F.from_json("raw_message", st).alias("r")).select(
        *[F.col("r")[f.name].alias(f.name) for f in st.fields]
    )


_OBJ = "json_type(vj) = 'OBJECT'"

# Reference SQL (DuckDB): profiles read with the declared schema.
PROFILE_DOCS_DECLARED_SCHEMA_SQL = f"""
SELECT
  CASE WHEN ok AND json_type(vj, '$.uid') IN ('UBIGINT','BIGINT') THEN CAST(json_extract(vj, '$.uid') AS BIGINT) END AS uid,
  CASE WHEN ok AND json_type(vj, '$.name') = 'VARCHAR' THEN json_extract_string(vj, '$.name') END AS name,
  CASE WHEN ok AND json_type(vj, '$.age') IN ('UBIGINT','BIGINT') THEN CAST(json_extract(vj, '$.age') AS INTEGER) END AS age,
  CASE WHEN ok AND json_type(vj, '$.addrs') = 'OBJECT' THEN
    struct_pack(country := json_extract_string(vj, '$.addrs.country'), city := json_extract_string(vj, '$.addrs.city')) END AS addrs
FROM (SELECT *, coalesce({_OBJ}, false) AS ok FROM (SELECT *, CASE WHEN json_valid(raw_message) THEN raw_message END AS vj FROM topic_messages) AS topic_messages WHERE topic = 'profile_docs' AND raw_message IS NOT NULL)
"""

# Reference SQL (DuckDB): profiles parsed into one struct column.
PROFILE_DOCS_JSON_NESTED_SQL = f"""
SELECT kafka_partition, msg_offset, raw_message,
  CASE WHEN coalesce({_OBJ}, false) THEN struct_pack(
    uid := CASE WHEN json_type(vj, '$.uid') IN ('UBIGINT','BIGINT') THEN CAST(json_extract(vj, '$.uid') AS BIGINT) END,
    name := json_extract_string(vj, '$.name'),
    age := json_extract_string(vj, '$.age'),
    addrs := CASE WHEN json_type(vj, '$.addrs') = 'OBJECT' THEN
      struct_pack(country := json_extract_string(vj, '$.addrs.country'), city := json_extract_string(vj, '$.addrs.city')) END
  ) END AS doc
FROM (SELECT *, CASE WHEN json_valid(raw_message) THEN raw_message END AS vj FROM topic_messages) AS topic_messages WHERE topic = 'profile_docs'
"""

# Reference SQL (DuckDB): profile records, with unparsable payloads kept as corrupt records.
PROFILE_DOCS_JSON_RECORDS_SQL = f"""
SELECT
  CASE WHEN ok AND json_type(vj, '$.uid') IN ('UBIGINT','BIGINT') THEN CAST(json_extract(vj, '$.uid') AS BIGINT) END AS uid,
  CASE WHEN ok THEN json_extract_string(vj, '$.name') END AS name,
  CASE WHEN ok THEN json_extract_string(vj, '$.age') END AS age,
  CASE WHEN ok AND json_type(vj, '$.addrs') = 'OBJECT' THEN
    struct_pack(city := json_extract_string(vj, '$.addrs.city'), country := json_extract_string(vj, '$.addrs.country')) END AS addrs,
  CASE WHEN NOT ok THEN raw_message END AS _corrupt_record
FROM (SELECT *, coalesce({_OBJ}, false) AS ok FROM (SELECT *, CASE WHEN json_valid(raw_message) THEN raw_message END AS vj FROM topic_messages) AS topic_messages WHERE topic = 'profile_docs' AND raw_message IS NOT NULL)
"""
