import pytest
from pyspark.sql import functions as F

from conveyor.jobs import specs as S
from conveyor.plans.job import JobSpecError, run_job, validate_job
from tests.oracle import assert_matches, duck

ORACLES = [
    (S.city_day_orders_by_variables, S.CITY_DAY_ORDERS_SQL),
    (S.sql_script_multi_insert, S.SQL_SCRIPT_MULTI_INSERT_SQL),
    (S.orders_fan_out_named_tables, S.ORDERS_FAN_OUT_SQL),
    (S.configured_steps_as_sql_functions, S.CONFIGURED_STEPS_SQL),
    (S.user_table_function, S.USER_TABLE_FUNCTION_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_spec_oracles(spark, sf001, odd, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)
    assert_matches(job(spark, odd), odd, sql)


def test_unfilled_variable_matches_nothing(spark, odd):
    assert S.city_day_orders_by_variables(spark, odd, city=None).count() == 0


def test_validation_findings(odd):
    spec = {
        "source": [{"plugin": "parquet", "path": "", "result_table_name": "a"}],
        "transform": [{"plugin": "sql", "source_table_name": "b"}, {"plugin": "nosuchstep"}],
        "sink": [],
    }
    problems = validate_job(spec)
    text = " | ".join(problems)
    assert "no sink" in text and "'path' is missing" in text and "'b' is used before" in text
    assert "unknown transform plugin 'nosuchstep'" in text and "'sql' is missing" in text
    with pytest.raises(JobSpecError):
        run_job(None, spec)


def test_split_statements():
    script = "SET a = 1;\nINSERT INTO t\nSELECT 1;\nSELECT ';'\n;"
    assert S.split_statements(script) == ["SET a = 1", "INSERT INTO t\nSELECT 1", "SELECT ';'"]


def test_user_functions(spark, odd):
    rows = S.user_scalar_function(spark, odd).collect()
    assert all(r.city_norm is None or r.city_norm == " ".join(r.city.split()).lower() for r in rows)
    agg = {r.user_id: r.amount_sq_sum for r in S.user_aggregate_function(spark, odd).collect()}
    want = dict(duck(odd).execute("select user_id, coalesce(sum(amount::double * amount::double), 0) from shop_orders group by 1").fetchall())
    assert set(agg) == set(want) and all(abs(agg[k] - want[k]) < 1e-6 * max(1, want[k]) for k in want)
    flagged = S.user_custom_step(spark, odd)
    assert flagged.where(F.col("is_large") != (F.coalesce(F.col("amount") >= 500, F.lit(False)))).count() == 0
