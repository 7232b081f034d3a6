import pytest

from conveyor.plans.job import run_job
from conveyor.sinks.connectors import ConnectorMissing, read_format, write_format


def test_named_tables_fan_out_and_field_names(spark, odd, tmp_out):
    spec = {
        "source": [
            {"plugin": "parquet", "path": f"{odd}/shop_orders.parquet", "result_table_name": "orders"},
            {"plugin": "parquet", "path": f"{odd}/user_accounts.parquet", "result_table_name": "users"},
        ],
        "transform": [
            {"plugin": "sql", "sql": "SELECT o.order_id, u.city FROM orders o JOIN users u ON o.user_id = u.user_id", "result_table_name": "joined"},
            {"plugin": "filter", "condition": "city IS NOT NULL", "source_table_name": "joined", "result_table_name": "with_city", "field_name": "id,town"},
        ],
        "sink": [
            {"plugin": "file", "path": f"{tmp_out}/a", "format": "parquet", "source_table_name": "joined"},
            {"plugin": "file", "path": f"{tmp_out}/b", "format": "json"},
        ],
    }
    result = run_job(spark, spec)
    assert result.last.columns == ["id", "town"]
    a = spark.read.parquet(f"{tmp_out}/a").count()
    b = spark.read.json(f"{tmp_out}/b").count()
    assert a >= b > 0


def test_missing_connector_is_a_clear_error(spark, odd, tmp_out):
    df = spark.read.parquet(f"{odd}/shop_orders.parquet").limit(1)
    with pytest.raises(ConnectorMissing):
        write_format(df, "iceberg", f"{tmp_out}/t", "append", {"write.format.default": "parquet"})
    with pytest.raises(ConnectorMissing):
        read_format(spark, "elasticsearch", {"es.nodes": "localhost"}, "idx")
