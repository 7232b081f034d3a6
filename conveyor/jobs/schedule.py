"""In what order stored job specifications can run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.functions.json import is_json_object
from conveyor.operators.graph import dependency_waves
from conveyor.sinks.keyed import stage
from conveyor.sources.tables import read_table

STEPS = "array<struct<plugin_name: string, path: string>>"


def file_paths(specs: DataFrame) -> DataFrame:
    """Distinct rows (job_id, step, path): the files that each job reads (source) and writes (sink)."""
    parsed = F.when(is_json_object("spec"), F.from_json("spec", f"source {STEPS}, sink {STEPS}"))
    jobs = specs.select("job_id", parsed.alias("spec"))
    kinds = [jobs.select("job_id", F.lit(kind).alias("step"), F.inline(f"spec.{kind}")) for kind in ("source", "sink")]
    return kinds[0].unionByName(kinds[1]).where("lower(plugin_name) = 'file' and path is not null").select("job_id", "step", "path").distinct()


def job_run_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many jobs each job waits for, and the wave in which it can run.

    A job waits for the others that write a file it reads.  Jobs that wait for
    themselves through others, and those behind them, have no wave.
    """
    specs = read_table(spark, base_dir, "job_specs")
    paths = stage(file_paths(specs), "job-paths")
    reads = paths.where("step = 'source'").select("job_id", "path")
    writes = paths.where("step = 'sink'").select(F.col("job_id").alias("writer"), "path")
    waits = stage(reads.join(writes, "path").where("job_id <> writer").select("job_id", "writer").distinct(), "job-waits")
    counts = waits.groupBy("job_id").agg(F.count("*").alias("waits_for"))
    waves = dependency_waves(waits).withColumnRenamed("node", "job_id")
    found = specs.select("job_id").join(counts, "job_id", "left").join(waves, "job_id", "left")
    waits_for = F.coalesce("waits_for", F.lit(0).cast("bigint"))
    return found.select("job_id", waits_for.alias("waits_for"), F.when(waits_for == 0, F.lit(0)).otherwise(F.col("wave")).cast("int").alias("wave"))
