"""Jobs declared as data: sources, transforms and sinks in a dict or JSON file.

A job is ``{"env": {...}, "variables": {...}, "source": [...], "transform": [...],
"sink": [...]}``.  Each step names its ``plugin`` (case-insensitive, or an import
path ``package.module:callable``) and its options.  The first source feeds the
transforms in order; every step may publish its output with
``result_table_name`` and read an earlier one with ``source_table_name``.
Sinks get the last result, or a named table.  All of it composes DataFrames
lazily, so Catalyst sees the whole job before anything runs.
"""

from __future__ import annotations

import importlib
import json
import re
from dataclasses import dataclass, field
from typing import Any, Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource


class JobSpecError(ValueError):
    """A job specification is invalid; ``problems`` lists every finding."""

    def __init__(self, problems: list[str]):
        super().__init__("; ".join(problems))
        self.problems = problems


@dataclass
class Step:
    kind: str  # source, transform or sink
    run: Callable[..., Any]
    required: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)


_STEPS: dict[tuple[str, str], Step] = {}


def register_step(kind: str, name: str, run: Callable, required=(), defaults=None) -> None:
    """Make a step available to job specs under ``name`` (matched case-insensitively)."""
    _STEPS[(kind, name.lower())] = Step(kind, run, tuple(required), dict(defaults or {}))


def _data_source_step(kind: str, source: type[DataSource]) -> Step:
    """A step that reads from, or appends to, a data source written in Python; it gets the step's plain options as text."""

    def run(spark: SparkSession, *args):
        *rows, options = args
        spark.dataSource.register(source)
        plain = {k: str(v) for k, v in options.items() if isinstance(v, (str, int, float))}
        if kind == "source":
            return spark.read.format(source.name()).options(**plain).load()
        return rows[0].write.format(source.name()).mode(options.get("save_mode", "append")).options(**plain).save()

    return Step(kind, run)


def register_data_source(source: type[DataSource]) -> None:
    """Make a data source written in Python available to job specs under its own name, as source and sink."""
    for kind in ("source", "sink"):
        _STEPS[kind, source.name().lower()] = _data_source_step(kind, source)


def _resolve(kind: str, name: str) -> Step | None:
    if not _STEPS:
        importlib.import_module("conveyor.plans.steps")
    step = _STEPS.get((kind, name.lower()))
    if step is not None:
        return step
    if ":" in name or "." in name:
        module, _, attr = name.replace(":", ".").rpartition(".")
        try:
            obj = getattr(importlib.import_module(module), attr)
        except (ImportError, AttributeError):
            return None
        if isinstance(obj, type) and issubclass(obj, DataSource):
            return _data_source_step(kind, obj)
        return Step(kind, obj)
    return None


_VAR = re.compile(r"\$\{([A-Za-z_][A-Za-z0-9_]*)\}")


def fill_variables(value, variables: dict):
    """Replace ``${name}`` in every text option; names without a value stay as written."""
    if isinstance(value, str):
        return _VAR.sub(lambda m: str(variables[m.group(1)]) if m.group(1) in variables else m.group(0), value)
    if isinstance(value, list):
        return [fill_variables(v, variables) for v in value]
    if isinstance(value, dict):
        return {k: fill_variables(v, variables) for k, v in value.items()}
    return value


def load_spec(spec) -> dict:
    if isinstance(spec, dict):
        return spec
    text = spec
    if not spec.lstrip().startswith("{"):
        with open(spec, encoding="utf-8") as fh:
            text = fh.read()
    return json.loads(text)


def _is_empty(v) -> bool:
    return v is None or (isinstance(v, (str, list, dict)) and len(v) == 0)


def validate_job(spec) -> list[str]:
    """Check a job before it runs and return every problem found (empty when valid).

    Checks: known step names, required options present and non-empty, at least
    one source and one sink, and named tables defined before they are used.
    """
    spec = load_spec(spec)
    problems: list[str] = []
    defined: set[str] = set()
    for kind, key in (("source", "source"), ("transform", "transform"), ("sink", "sink")):
        steps = spec.get(key) or []
        if kind in ("source", "sink") and not steps:
            problems.append(f"job has no {kind}")
        for i, opts in enumerate(steps):
            name = opts.get("plugin") or opts.get("plugin_name")
            where = f"{kind}[{i}]"
            if _is_empty(name):
                problems.append(f"{where}: missing plugin name")
                continue
            step = _resolve(kind, name)
            if step is None:
                problems.append(f"{where}: unknown {kind} plugin {name!r}")
                continue
            for req in step.required:
                if _is_empty(opts.get(req)):
                    problems.append(f"{where} ({name}): option {req!r} is missing or empty")
            src = opts.get("source_table_name")
            if src and kind != "source" and src not in defined:
                problems.append(f"{where} ({name}): table {src!r} is used before it is defined")
            if opts.get("result_table_name"):
                defined.add(opts["result_table_name"])
    return problems


def apply_field_names(df: DataFrame, field_name) -> DataFrame:
    """Rename the columns of a table as it is published (``field_name = "a,b,c"``)."""
    names = [n.strip() for n in field_name.split(",")] if isinstance(field_name, str) else list(field_name)
    return df.toDF(*names)


def apply_computed(df: DataFrame, computed: dict[str, str]) -> DataFrame:
    """Add columns computed from SQL expressions, as a source table declaration does."""
    return df.withColumns({name: F.expr(expr) for name, expr in computed.items()})


def _consumers(spec: dict, name: str) -> int:
    """How many later steps read the named table (by name, or inside SQL text)."""
    word = re.compile(r"\b" + re.escape(name) + r"\b")
    n = 0
    for opts in (spec.get("transform") or []) + spec["sink"]:
        if opts.get("source_table_name") == name:
            n += 1
        elif isinstance(opts.get("sql"), str) and word.search(opts["sql"]):
            n += 1
    return n


@dataclass
class JobResult:
    tables: dict[str, DataFrame]
    last: DataFrame | None
    sink_outputs: list[Any]


def run_job(spark: SparkSession, spec, variables: dict | None = None, first: DataFrame | None = None) -> JobResult:
    """Validate, then compose and run a job.  Sinks run in order; they are not atomic together.

    A table read by more than one sink is persisted first, so shared input is
    computed once.  ``first`` takes the place of the first source's rows.
    """
    spec = load_spec(spec)
    variables = {**spec.get("variables", {}), **(variables or {})}
    spec = fill_variables({k: v for k, v in spec.items() if k != "variables"}, variables)
    problems = validate_job(spec)
    if problems:
        raise JobSpecError(problems)
    for key, value in (spec.get("env") or {}).items():
        if key.startswith("spark."):
            spark.conf.set(key, str(value))
    tables: dict[str, DataFrame] = {}

    def publish(df: DataFrame, opts: dict) -> DataFrame:
        if opts.get("field_name"):
            df = apply_field_names(df, opts["field_name"])
        if opts.get("computed"):
            df = apply_computed(df, opts["computed"])
        name = opts.get("result_table_name")
        if name:
            tables[name] = df
            df.createOrReplaceTempView(name)
        return df

    current: DataFrame | None = None
    for i, opts in enumerate(spec["source"]):
        step = _resolve("source", opts.get("plugin") or opts["plugin_name"])
        rows = first if i == 0 and first is not None else step.run(spark, {**step.defaults, **opts})
        df = publish(rows, opts)
        if i == 0:
            current = df
    for opts in spec.get("transform") or []:
        step = _resolve("transform", opts.get("plugin") or opts["plugin_name"])
        src = tables[opts["source_table_name"]] if opts.get("source_table_name") else current
        current = publish(step.run(spark, src, {**step.defaults, **opts}), opts)
    sinks = spec["sink"]
    persisted = []
    for name, df in tables.items():
        if _consumers(spec, name) > 1:
            df.persist()
            persisted.append(df)
    outputs = []
    try:
        for opts in sinks:
            step = _resolve("sink", opts.get("plugin") or opts["plugin_name"])
            target = tables[opts["source_table_name"]] if opts.get("source_table_name") else current
            outputs.append(step.run(spark, target, {**step.defaults, **opts}))
    finally:
        for df in persisted:
            df.unpersist()
    return JobResult(tables, current, outputs)


def run_stream_job(spark: SparkSession, spec, checkpoint: str, variables: dict | None = None) -> None:
    """Run a job as a stream: its first source, a folder of files, is read as files arrive, and each micro-batch runs all steps.

    Takes what has arrived since the last run with this ``checkpoint``, then returns.  A
    batch may run again after a failure, so sinks should replace by key.
    """
    from conveyor.streaming.run import run_batches
    from conveyor.streaming.sources import read_landed

    filled = fill_variables(load_spec(spec), {**load_spec(spec).get("variables", {}), **(variables or {})})
    source = filled["source"][0]
    name = source.get("plugin") or source["plugin_name"]
    schema = source.get("schema") or _resolve("source", name).run(spark, source).schema
    stream = read_landed(spark, source["path"], schema, source.get("format", "json") if name.lower() == "file" else name.lower())
    run_batches(stream, lambda batch, _: run_job(batch.sparkSession, spec, variables, first=batch), checkpoint)
