import pytest
from conveyor.jobs import profiles as P
from tests.oracle import assert_matches

ORACLES = [
    (P.profile_docs_declared_schema_read, P.PROFILE_DOCS_DECLARED_SCHEMA_SQL),
    (P.profile_docs_json_nested, P.PROFILE_DOCS_JSON_NESTED_SQL),
    (P.profile_docs_json_records, P.PROFILE_DOCS_JSON_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_event_oracles(spark, sf001, odd, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)
    assert_matches(job(spark, odd), odd, sql)
