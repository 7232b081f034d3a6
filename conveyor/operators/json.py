"""JSON steps: replace a raw table by parsed records, flatten keys into columns, nest into a struct."""

from __future__ import annotations

import json as _json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conveyor.functions.json import is_json_object
from conveyor.session import scratch_path

CORRUPT = "_corrupt_record"


def stage_text(df: DataFrame, field: str, name: str = "json-text") -> str:
    """Write one text column as line files under the checkpoint root and return the folder.

    The JSON reader then infers and parses inside the JVM, with no Python round trip.
    """
    path = scratch_path(df.sparkSession, name)
    df.select(F.col(field).cast("string").alias("value")).where(F.col("value").isNotNull()).write.text(path)
    return path


def infer_json_schema(df: DataFrame, field: str, sampling_ratio: float = 1.0) -> T.StructType:
    """Infer a schema from the JSON text in ``field`` with Spark's JSON reader (one extra pass)."""
    path = stage_text(df, field, "json-infer")
    return df.sparkSession.read.option("samplingRatio", sampling_ratio).json(path).schema


def schema_from_samples(spark: SparkSession, samples: list[str | dict]) -> T.StructType:
    """Merge the schemas of sample documents into one wide struct (first sample wins a name clash)."""
    fields: dict[str, T.StructField] = {}
    for doc in samples:
        text = doc if isinstance(doc, str) else _json.dumps(doc)
        ddl = spark.range(1).select(F.schema_of_json(F.lit(text))).first()[0]
        st = T._parse_datatype_string(ddl)
        for f in st.fields:
            fields.setdefault(f.name, f)
    return T.StructType(list(fields.values()))


def json_records(df: DataFrame, source_field: str = "raw_message", schema: T.StructType | str | None = None) -> DataFrame:
    """Replace the table by the records parsed from ``source_field``.

    Without a schema, the text is staged and read with the JSON reader, which
    infers the schema, expands top-level arrays into several rows and puts lines
    that do not parse into ``_corrupt_record``.  With a schema, ``from_json``
    parses in place (also on streams); the schema may carry ``_corrupt_record``.
    """
    spark = df.sparkSession
    if schema is None:
        path = stage_text(df, source_field, "json-records")
        return spark.read.option("columnNameOfCorruptRecord", CORRUPT).option("mode", "PERMISSIVE").json(path)
    st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    parsed = F.from_json(F.col(source_field), st, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    return df.where(F.col(source_field).isNotNull()).select(parsed.alias("_r")).select("_r.*")


def json_flatten(df: DataFrame, source_field: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Add the top-level keys of the JSON in ``source_field`` as columns, keeping the input columns.

    A payload that is not a JSON object gives NULL in every added column.
    """
    st = schema if schema is not None else infer_json_schema(df, source_field)
    st = T._parse_datatype_string(st) if isinstance(st, str) else st
    parsed = F.when(is_json_object(source_field), F.from_json(F.col(source_field), st))
    tmp = "__conveyor_json"
    out = df.withColumn(tmp, parsed)
    return out.withColumns({f.name: F.col(tmp)[f.name] for f in st.fields}).drop(tmp)


def json_nested(df: DataFrame, source_field: str, target_field: str, schema: T.StructType | str) -> DataFrame:
    """Parse ``source_field`` into one struct column; NULL when not a JSON object."""
    st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    return df.withColumn(target_field, F.when(is_json_object(source_field), F.from_json(F.col(source_field), st)))


def json_sample_schema(df: DataFrame, source_field: str, samples: list[str | dict]) -> DataFrame:
    """Flatten with the merged schema of sample documents; keys outside the samples are dropped."""
    return json_flatten(df, source_field, schema_from_samples(df.sparkSession, samples))
