import json

import pytest

from conveyor.jobs import accounts as A
from conveyor.sinks.messages import DeliveryError
from tests.oracle import assert_matches, duck

ORACLES = [
    (A.account_changes_upsert, A.ACCOUNT_CHANGES_UPSERT_SQL),
    (A.account_changes_increment, A.ACCOUNT_CHANGES_INCREMENT_SQL),
    (A.account_changes_keep_old_on_null, A.ACCOUNT_CHANGES_KEEP_OLD_ON_NULL_SQL),
    (A.account_keyed_write_modes, A.ACCOUNT_KEYED_WRITE_MODES_SQL),
    (A.accounts_without_orders, A.ACCOUNTS_WITHOUT_ORDERS_SQL),
    (A.snapshot_users_reconcile, A.SNAPSHOT_USERS_RECONCILE_SQL),
    (A.user_age_bands, A.USER_AGE_BANDS_SQL),
    (A.users_older_than_city_average, A.USERS_OLDER_THAN_CITY_AVERAGE_SQL),
    (A.users_set_operations, A.USERS_SET_OPERATIONS_SQL),
    (A.accounts_to_kv_store, A.ACCOUNTS_TO_KV_STORE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_account_oracles(spark, sf001, odd, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)
    assert_matches(job(spark, odd), odd, sql)


def test_topic_messages(spark, odd):
    rows = A.accounts_to_topic_messages(spark, odd).collect()
    con = duck(odd)
    assert len(rows) == con.execute("select count(*) from user_accounts").fetchall()[0][0]
    for r in rows:
        d = json.loads(r.value)
        assert r.msg_key is None and d["user_id"] == r.user_id
        assert all(v is not None for v in d.values())
    with pytest.raises(DeliveryError):
        A.accounts_to_topic_messages(spark, odd, semantic="exactly_once")


def stop():
    raise RuntimeError("stopped")


def test_increment_replay_does_not_count_twice(spark, monkeypatch):
    from pyspark.sql import functions as F

    from conveyor.operators import keyed
    from conveyor.session import scratch_path
    from conveyor.sinks.keyed import create_keyed_table, replace_table_once

    # Made-up stored row and change for the check.
    target = spark.createDataFrame([(1, 5, "x")], "k long, n long, s string")
    changes = spark.createDataFrame([(1, 2, "y", 1)], "k long, n long, s string, t long")
    root = scratch_path(spark, "inc")
    create_keyed_table(spark, "inc_t", target, root)
    for broken in (True, False, False):
        merged = keyed.increment(spark.table("inc_t"), changes, "k", ["n"], ["t"], ["s"])
        if broken:  # stops before the switch
            with pytest.raises(RuntimeError), monkeypatch.context() as patch:
                patch.setattr(type(spark), "sql", lambda self, text, f=type(spark).sql: f(self, text) if text.startswith("DESCRIBE") else stop())
                replace_table_once(spark, "inc_t", merged, root, "load-1")
        else:
            replace_table_once(spark, "inc_t", merged, root, "load-1")
    assert [tuple(r) for r in spark.table("inc_t").collect()] == [(1, 7, "y")]
