import re

import pytest

from conveyor.jobs import combined as J
from tests.oracle import assert_matches

ORACLES = [(J.user_profile_from_all_stores, J.USER_PROFILE_SQL, 2), (J.city_day_activity_report, J.CITY_DAY_ACTIVITY_SQL, 3)]


@pytest.mark.parametrize("job,sql,shuffles", ORACLES, ids=[j.__name__ for j, *_ in ORACLES])
def test_one_pass_over_all_sources(spark, sf001, odd, job, sql, shuffles):
    """One shuffle for the report, and one for each source whose repeated rows count once."""
    assert_matches(job(spark, sf001), sf001, sql)
    assert_matches(job(spark, odd), odd, sql)
    plan = job(spark, odd)._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan
    planned = job(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", planned)) == shuffles
