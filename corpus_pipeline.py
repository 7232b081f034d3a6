"""Builds a training corpus from raw documents: quality, language, near-duplicates, mix, tokens.

Every stage takes (spark, docs, base_dir), where ``docs`` has the columns of the
``documents`` table, and decides on all documents that the stage before it kept.  Stages are
written as Parquet to the shared folder that ``spark.checkpoint.dir`` names and
read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from conveyor.llm.bpe import encode_documents
from conveyor.llm.language_id import drop_unknown_language
from conveyor.llm.mixing import mix_documents
from conveyor.llm.quality import keep_good_documents
from conveyor.llm.simhash import drop_near_duplicates
from conveyor.session import scratch_path
from conveyor.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    """Keep few whole texts in memory at a time.

    They go to Python 1,000 at a time: with Spark's usual 10,000 every worker would hold the room
    of several such batches.  And they are written in row groups of 16 MB, as a task
    collects a whole group in the heap first, by default 128 MB.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        spark.conf.set("parquet.block.size", str(16 << 20))
        return stage(spark, docs, base_dir)

    return run_stage


STAGES = [
    ("quality classifier", _in_small_batches(keep_good_documents)),
    ("language ID", _in_small_batches(drop_unknown_language)),
    ("SimHash near-dedup", _in_small_batches(drop_near_duplicates)),
    ("mixing sources to target weights", _in_small_batches(mix_documents)),
    ("BPE encoding and decoding", _in_small_batches(encode_documents)),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training corpus made from ``documents``: the kept rows with their token ids."""
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{number}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
