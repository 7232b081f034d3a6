import random

import pytest
from pyspark.sql import functions as F

from conveyor.jobs import history as J
from conveyor.operators.history import change_periods, extend_periods
from conveyor.operators.ranges import range_join
from tests.oracle import assert_matches, spark_rows

ORACLES = [
    (J.orders_with_account_state_at_order_time, J.ORDERS_WITH_ACCOUNT_STATE_SQL),
    (J.account_history_periods, J.ACCOUNT_HISTORY_PERIODS_SQL),
    (J.account_period_orders, J.ACCOUNT_PERIOD_ORDERS_SQL),
    (J.host_outage_orders, J.HOST_OUTAGE_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_history_oracles(spark, sf001, odd, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)
    assert_matches(job(spark, odd), odd, sql)


def test_periods_do_not_depend_on_loads(spark):
    """Changes made up for the test, a third of them of one key and many at equal times, in one load or in three."""
    random.seed(4)
    rows = [(random.choice([1, 1, 2, 3, 4]), random.randint(0, 9), i, random.random() < 0.3, f"v{i}") for i in range(80)]
    schema = "k int, at int, id int, gone boolean, v string"
    how = ("k", "at", "id", F.col("gone"), ["v"])
    at_once = spark_rows(change_periods(spark.createDataFrame(rows, schema), *how))
    random.shuffle(rows)
    first, *later = (spark.createDataFrame(part, schema) for part in (rows[:30], rows[30:60], rows[20:]))
    table = change_periods(first, *how)
    for load in later:
        table = extend_periods(table, load, *how)
    assert spark_rows(table) == at_once


def test_range_join_meets_in_bins(spark):
    random.seed(6)
    points = [(i, random.randint(-50, 2000)) for i in range(300)]
    ranges = [(i, low, random.choice([None, low, low + 1, low + random.randint(0, 2500)])) for i, low in enumerate(random.choices(range(-60, 2100), k=200))]
    got = range_join(spark.createDataFrame(points, "p int, at int"), spark.createDataFrame(ranges, "r int, low int, high int"), "at", "low", "high")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert sorted((x.p, x.r) for x in got.collect()) == sorted((p, r) for p, at in points for r, low, high in ranges if low <= at and (high is None or at < high))
