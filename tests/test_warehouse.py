"""Versioned tables: atomic switches, schema checks on load, reopening in a new session."""

from __future__ import annotations

import datetime as dt

import pytest

from quayside.plans import jobs
from quayside.plans.warehouse import Warehouse
from quayside.sources.extracts import SchemaMismatch, read_named_extract
from quayside.sources.schemas import RAW_CUSTOMERS, RAW_ORDERS
from tests.conftest import data_dir


def _raw(spark, n_customers=3, n_orders=4):
    # Made-up customers and orders for the tests.
    customers = [(f"C{i:05d}", "A", "B", "a@b.c", "FR", dt.date(2024, 1, 1)) for i in range(n_customers)]
    orders = [(f"O{i:06d}", "C00000", "2024-01-02", 1.0, "paid") for i in range(n_orders)]
    return spark.createDataFrame(customers, RAW_CUSTOMERS), spark.createDataFrame(orders, RAW_ORDERS)


def test_reload_replaces_never_appends(spark, warehouse):
    c, o = _raw(spark)
    jobs.load_raw_tables(warehouse, c, o)
    counts = {r["table_name"]: r["n_rows"] for r in jobs.load_raw_tables(warehouse, c, o).collect()}
    assert counts == {"raw_customers": 3, "raw_orders": 4}
    assert spark.table("raw.raw_orders").count() == 4


def test_bad_schema_keeps_previous_tables(spark, warehouse):
    c, o = _raw(spark)
    jobs.load_raw_tables(warehouse, c, o)
    wrong = o.withColumnRenamed("amount", "total")
    c2, _ = _raw(spark, n_customers=7)
    with pytest.raises(SchemaMismatch):
        jobs.load_raw_tables(warehouse, c2, wrong)
    assert warehouse.read(*jobs.RAW_CUSTOMERS_TABLE).count() == 3


def test_extract_schema_is_checked(spark, scratch_root):
    path = f"{scratch_root}/bad-extract"
    spark.range(3).write.mode("overwrite").parquet(f"{path}/raw_orders.parquet")
    with pytest.raises(SchemaMismatch):
        read_named_extract(spark, path, "raw_orders")


def test_uncommitted_version_is_invisible(spark, warehouse):
    c, o = _raw(spark)
    jobs.load_raw_tables(warehouse, c, o)
    c2, _ = _raw(spark, n_customers=9)
    warehouse.stage(c2, *jobs.RAW_CUSTOMERS_TABLE)  # written but never committed
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.read(*jobs.RAW_CUSTOMERS_TABLE).count() == 3


def test_reopen_in_new_session(spark, warehouse):
    folder = data_dir("sf0.001")
    try:
        jobs.refresh_from_folder(warehouse, folder)
    except jobs.ChecksFailed as failed:
        assert failed.summary.count() == 17
    other = spark.newSession()
    _, listing = jobs.reopen_warehouse(other, warehouse.root)
    got = {r["table_name"]: (r["kind"], r["n_rows"]) for r in listing.collect()}
    n_customers = spark.read.parquet(f"{folder}/raw_customers.parquet").count()
    n_orders = spark.read.parquet(f"{folder}/raw_orders.parquet").count()
    assert got["stg_customers"] == ("view", n_customers)
    assert got["rpt_customer_revenue"] == ("table", n_customers)
    assert got["fct_orders"] == ("table", n_orders)
    assert len(got) == 8
    assert other.catalog.tableExists("stg_orders")


def test_refresh_on_clean_data_passes(spark, warehouse):
    c, o = _raw(spark, n_customers=1, n_orders=1)
    summary = jobs.refresh_warehouse(warehouse, c, o)
    assert all(r["passed"] for r in summary.collect())


def test_ancestors_rebuild_leaves_daily_report(spark, warehouse):
    c, o = _raw(spark)
    jobs.refresh_warehouse(warehouse, c, o)
    before = warehouse.current(*jobs.RPT_DAILY_REVENUE)
    jobs.build_customer_revenue_with_ancestors(warehouse)
    assert warehouse.current(*jobs.RPT_DAILY_REVENUE) == before


def test_quarantine_split_keeps_every_row(spark, warehouse):
    folder = data_dir("odd")
    orders = read_named_extract(spark, folder, "raw_orders")
    customers = read_named_extract(spark, folder, "raw_customers")
    out = jobs.quarantine_orders(warehouse, orders, customers)
    clean, bad = out[jobs.CLEAN_ORDERS], out[jobs.QUARANTINED_ORDERS]
    assert clean.columns == orders.columns
    assert bad.columns == orders.columns + ["reasons"]
    assert clean.count() + bad.count() == orders.count()
    assert spark.table("quality.quarantined_orders").count() == bad.count()


def test_quarantine_with_nothing_to_quarantine(spark, warehouse):
    c, o = _raw(spark, n_customers=1, n_orders=1)
    out = jobs.quarantine_orders(warehouse, o, c)
    assert out[jobs.CLEAN_ORDERS].count() == 1
    assert out[jobs.QUARANTINED_ORDERS].count() == 0
