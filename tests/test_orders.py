import json
import os

import pytest
from pyspark.sql import functions as F

from conveyor.jobs import orders as J
from tests.oracle import assert_matches, duck

ORACLES = [
    (J.orders_revenue_rollup, J.ORDERS_REVENUE_ROLLUP_SQL),
    (J.order_item_counts, J.ORDER_ITEM_COUNTS_SQL),
    (J.orders_price_band_join, J.ORDERS_PRICE_BAND_JOIN_SQL),
    (J.orders_enriched_by_account, J.ORDERS_ENRICHED_BY_ACCOUNT_SQL),
    (J.orders_rank_per_user, J.ORDERS_RANK_PER_USER_SQL),
    (J.running_order_totals, J.RUNNING_ORDER_TOTALS_SQL),
    (J.orders_weighted_shard_assignment, J.ORDERS_WEIGHTED_SHARD_SQL),
    (J.orders_warehouse_conform, J.ORDERS_WAREHOUSE_CONFORM_SQL),
    (J.catalog_query_source, J.CATALOG_QUERY_SOURCE_SQL),
    (J.order_lines_split_columns, J.ORDER_LINES_SPLIT_COLUMNS_SQL),
    (J.orders_from_two_sources_union, J.ORDERS_FROM_TWO_SOURCES_UNION_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_orders_oracles(spark, sf001, odd, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)
    assert_matches(job(spark, odd), odd, sql)


def source_rows(spark, base, cols):
    return sorted(tuple(r) for r in spark.read.parquet(f"{base}/shop_orders.parquet").select(*cols).collect())


def test_partitioned_files_round_trip(spark, odd, tmp_out):
    out = os.path.join(tmp_out, "o")
    back = J.orders_to_partitioned_files(spark, odd, out)
    assert sorted(tuple(r) for r in back.select(*J.ORDER_COLUMNS).collect()) == source_rows(spark, odd, J.ORDER_COLUMNS)
    days = {r.bi_dt for r in back.select("bi_dt").distinct().collect()}
    assert {d.split("=")[1] for d in os.listdir(out) if d.startswith("bi_dt=")} == days
    with pytest.raises(Exception):
        J.orders_to_partitioned_files(spark, odd, out, save_mode="error")
    assert J.orders_to_partitioned_files(spark, odd, out, save_mode="ignore").count() == back.count()
    assert J.orders_to_partitioned_files(spark, odd, out, save_mode="append").count() == 2 * back.count()


def test_format_round_trip(spark, odd):
    df = J.orders_file_format_round_trip(spark, odd)
    cols = ["order_id", "user_id", "user_name", "order_time", "amount", "qty", "status", "coupon"]
    want = source_rows(spark, odd, cols)
    for fmt in ("parquet", "orc", "json", "csv"):
        got = sorted(tuple(r) for r in df.where(F.col("format") == fmt).select(*cols).collect())
        if fmt == "csv":
            norm = lambda rows: [tuple(None if v == "" else v for v in r) for r in rows]
            assert norm(got) == norm(want)
        else:
            assert got == want, fmt


def test_writes_keep_rows(spark, odd, tmp_out):
    want = source_rows(spark, odd, ["order_id", "user_id", "amount"])
    for df in (
        J.orders_time_stamped_output_path(spark, odd, tmp_out),
        J.orders_written_by_n_writers(spark, odd, 3, os.path.join(tmp_out, "n")),
        J.orders_table_format_write(spark, odd).select("order_id", "user_id", "amount"),
    ):
        assert sorted(tuple(r) for r in df.collect()) == want
    stamped = [d for d in os.listdir(os.path.join(tmp_out, "out")) if d.startswith("orders_")]
    assert len(stamped) == 1 and len(stamped[0]) == len("orders_") + 14
    files = [f for f in os.listdir(os.path.join(tmp_out, "n")) if f.startswith("part-")]
    assert 1 <= len(files) <= 3
    over = J.orders_table_format_write(spark, odd, save_mode="overwrite")
    assert over.where(F.col("bi_dt") < "20240315").count() == 0


def test_catalog_jobs(spark, odd):
    saved = J.orders_catalog_table_save(spark, odd)
    assert saved.count() == spark.read.parquet(f"{odd}/shop_orders.parquet").count()
    src = spark.read.parquet(f"{odd}/shop_orders.parquet")
    day = "20240310"
    after = J.orders_catalog_insert_overwrite_day(spark, odd, day)
    others = src.where(F.col("bi_dt") != day).count()
    paid = src.where((F.col("bi_dt") == day) & (F.lower(F.trim("status")) == "paid")).count()
    assert after.count() == others + paid
    assert {r.status for r in after.where(F.col("bi_dt") == day).collect()} <= {"paid"}


def test_console_and_report(spark, odd, capsys):
    assert J.orders_console_preview(spark, odd, 5).count() == 5
    assert J.orders_console_preview(spark, odd, 0).count() == 0
    assert J.orders_console_preview(spark, odd, -1, "json").count() == spark.read.parquet(f"{odd}/shop_orders.parquet").count()
    rep = J.orders_mail_report_extract(spark, odd, 10)
    rows = rep.collect()
    assert [r.rank for r in rows] == list(range(1, 11))
    assert all(len(r.order_time) == 19 for r in rows)


def test_shard_files(spark, odd):
    df = J.orders_shard_bulk_files(spark, odd)
    rows = df.collect()
    assert len(rows) == spark.read.parquet(f"{odd}/shop_orders.parquet").count()
    for r in rows:
        key = r.line.split("\t")[1]
        if key != "":
            k = int(key) % 6
            assert r.shard == (1 if k == 0 else 2 if k <= 2 else 3)
        assert r.shard in (1, 2, 3)


def test_encodings(spark, odd):
    con = duck(odd)
    n = con.execute("select count(*) from shop_orders").fetchall()[0][0]
    lines = J.orders_delimited_stream_load(spark, odd).collect()
    assert len(lines) == n
    for r in lines:
        parts = r.line.split("\t")
        assert len(parts) == 11 and parts[0] == r.order_id
    docs = J.orders_json_stream_load(spark, odd).collect()
    for r in docs:
        d = json.loads(r.doc)
        assert len(d) == 11 and all(v is None or isinstance(v, str) for v in d.values())
    cells = J.orders_wide_column_cells(spark, odd)
    want = con.execute(
        "select count(*) from (select unnest([shard_key::varchar, user_name, order_time::varchar, bi_dt, amount::varchar, qty::varchar, status, array_to_string(items, ','), coupon, ship_city]) v from shop_orders) where v is not null"
    ).fetchall()[0][0]
    assert cells.count() == want


def test_prefixed_uuids_are_unique_and_stay_the_same(spark, odd):
    tagged = J.orders_add_prefixed_uuid(spark, odd)
    rows = tagged.collect()
    assert all(len(r.row_uuid) == 39 and r.row_uuid.startswith("so-") for r in rows)
    assert len({r.row_uuid for r in rows}) == len(rows)
    assert sorted(tagged.collect()) == sorted(rows)
