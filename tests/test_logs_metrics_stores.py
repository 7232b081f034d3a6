import json
import math

import pytest
from pyspark.sql import functions as F

from conveyor.jobs import logs as L
from conveyor.jobs import metrics as M
from tests.oracle import assert_matches, duck

ORACLES = [
    (L.top_paths_by_hits, L.TOP_PATHS_BY_HITS_SQL),
    (L.log_lines_named_computed_columns, L.LOG_LINES_COMPUTED_SQL),
    (L.log_lines_replace_literal, L.LOG_LINES_REPLACE_LITERAL_SQL),
    (L.log_lines_replace_regex, L.LOG_LINES_REPLACE_REGEX_SQL),
    (L.access_log_split_to_daily_folders, L.ACCESS_LOG_FIELDS_SQL),
    (M.metrics_hourly_rollup, M.METRICS_HOURLY_ROLLUP_SQL),
    (M.metric_time_slice_read, M.METRIC_TIME_SLICE_SQL),
    (M.metrics_to_druid_rows, M.METRICS_TO_DRUID_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_oracles(spark, sf001, odd, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)
    assert_matches(job(spark, odd), odd, sql)


def test_latency_percentiles(spark, odd):
    got = {(r.day, r.method): r for r in L.request_latency_percentiles_approx(spark, odd).collect()}
    counts = duck(odd).execute(L.LATENCY_COUNTS_SQL).fetchall()
    assert len(got) == len(counts)
    vals = duck(odd).execute(
        f"WITH f AS ({L.ACCESS_LOG_FIELDS_SQL}), d AS (SELECT DISTINCT ON (file_path, line_no) * FROM f) "
        "SELECT dt, upper(method), list(CAST(latency_ms AS BIGINT) ORDER BY CAST(latency_ms AS BIGINT)) FROM d "
        "WHERE regexp_full_match(latency_ms, '[0-9]+') GROUP BY 1, 2"
    ).fetchall()
    for day, method, xs in vals:
        r = got[(day, method)]
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * len(xs))


def test_split_struct_and_text_round_trip(spark, odd):
    rows = L.log_lines_split_struct(spark, odd).collect()
    for r in rows[:500]:
        assert r.parts.f1 is not None
    src = sorted(x[0].removesuffix("\r") for x in duck(odd).execute("select raw_message from log_lines").fetchall())
    back = sorted(r.raw_message for r in L.log_lines_text_round_trip(spark, odd).collect())
    assert back == src


def test_line_points(spark, odd):
    pts = M.metrics_to_line_points(spark, odd).collect()
    n = duck(odd).execute("select count(*) from metric_points where value is not null or healthy is not null").fetchall()[0][0]
    assert len(pts) == n
    for p in pts[:300]:
        assert set(p.fields) <= {"value", "healthy"} and all(v is not None for v in p.tags.values())
        if "value" in p.fields:
            float(p.fields["value"])
