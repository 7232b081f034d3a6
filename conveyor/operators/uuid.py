"""Tag rows with a prefixed random UUID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyor.session import checkpoint_root


def add_prefixed_uuid(df: DataFrame, fields: str = "uuid", prefix: str = "", materialize: bool = True) -> DataFrame:
    """Add ``prefix`` + a canonical 36-character random UUID (version 4) per row.

    ``uuid()`` is non-deterministic, so a table that feeds several sinks would get
    new ids on every recomputation.  With ``materialize`` the tagged table is
    checkpointed to the shared checkpoint folder (a reliable, lineage-cutting
    copy that survives lost executors), so every sink reads the same ids.
    The generator is Java's secure random; values are not meant as secrets.
    """
    tagged = df.withColumn(fields, F.concat(F.lit(prefix), F.expr("uuid()")))
    if materialize:
        checkpoint_root(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    return tagged
