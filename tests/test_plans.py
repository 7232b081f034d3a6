from conveyor.jobs import orders


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_band_table_is_broadcast(spark, sf001):
    assert "BroadcastNestedLoopJoin" in plan(orders.orders_price_band_join(spark, sf001))
