import json
import random

from conveyor.jobs.schedule import job_run_order
from conveyor.operators.graph import dependency_waves
from conveyor.sources.tables import read_table


def plain_waves(waits: dict[int, set[int]]) -> dict[int, int]:
    """Waves by taking off, again and again, all nodes whose dependencies are done."""
    waves, nodes = {}, set(waits) | {a for on in waits.values() for a in on}
    while ready := [n for n in nodes - set(waves) if all(a in waves for a in waits.get(n, ()))]:
        waves |= {n: max((waves[a] + 1 for a in waits.get(n, ())), default=0) for n in ready}
    return waves


def check(spark, pairs):
    waits: dict[int, set[int]] = {}
    for node, on in pairs:
        waits.setdefault(node, set()).add(on)
    got = [tuple(r) for r in dependency_waves(spark.createDataFrame(pairs, "node long, on long")).collect()]
    assert len(dict(got)) == len(got) and dict(got) == plain_waves(waits)


def test_long_chain_with_branches_and_a_cycle_behind(spark):
    chain = [(i, i - 1) for i in range(1, 1000)]
    check(spark, chain + [(500, 3), (2000, 999), (2000, 5), (3000, 3001), (3001, 3002), (3002, 3000), (3003, 3001), (3003, 7), (3004, 3003), (3005, 3005)])


def test_random_graphs(spark):
    random.seed(8)
    check(spark, [(random.randint(1, 60), random.randint(0, 40)) for _ in range(60)])
    check(spark, [(b, random.randint(0, b - 1)) for b in range(1, 80) for _ in range(random.choice([1, 1, 2]))])


def test_jobs(spark, odd):
    reads, writes, ids = {}, {}, []
    for row in read_table(spark, odd, "job_specs").collect():
        ids.append(row.job_id)
        try:
            spec = json.loads(row.spec or "")
        except ValueError:
            continue
        for kind, found in (("source", reads), ("sink", writes)):
            steps = spec.get(kind) if isinstance(spec.get(kind), list) else []
            found[row.job_id] = {s["path"] for s in steps if str(s.get("plugin_name")).lower() == "file" and s.get("path") is not None}
    by_path: dict[str, set[int]] = {}
    for job, paths in writes.items():
        for path in paths:
            by_path.setdefault(path, set()).add(job)
    waits = {job: {a for path in reads.get(job, ()) for a in by_path.get(path, ())} - {job} for job in ids}
    waves = plain_waves(waits)
    got = {(r.job_id, r.waits_for, r.wave) for r in job_run_order(spark, odd).collect()}
    assert got == {(job, len(waits[job]), waves.get(job)) for job in ids} and len(got) == len(ids)
