"""Tables stored in buckets of a key, so that joins by that key need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_in_buckets(df: DataFrame, table: str, key: str, buckets: int) -> DataFrame:
    """Save rows as a catalog table, dealt to ``buckets`` files by ``key`` and sorted by it in each.

    Tables with the same number of buckets join by the key bucket by bucket.  Rows are
    dealt before they are written, so there is one file for each bucket, however many tasks
    read the source.  A key with a large share of the rows fills one bucket; store such tables otherwise.
    """
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)
