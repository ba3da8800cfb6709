"""Jobs on a warehouse as it is stored: withdrawing a delivery, looking inside."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayside import apps
from quayside.operators.incremental import without_keys
from quayside.plans import jobs
from quayside.plans.warehouse import Warehouse
from tests.conftest import data_dir
from tests.helpers import canon, spark_rows

TABLES = (jobs.FCT_ORDERS, jobs.DIM_CUSTOMERS, jobs.CUSTOMER_HISTORY, jobs.RPT_CUSTOMER_REVENUE,
          jobs.RPT_DAILY_REVENUE, jobs.DELIVERIES_WITHOUT_KEY, jobs.CHECK_RESULTS)


def _contents(wh):
    return {t: canon(spark_rows(wh.read(*t))) for t in TABLES}


def test_withdrawn_delivery_was_never_there(spark, scratch_root, folder):
    wh, never = (Warehouse(spark, f"{scratch_root}/{name}-{id(folder)}") for name in ("withdrawn", "never"))
    raw = apps._customers(spark, folder), apps._orders(spark, folder)
    customers, orders = apps.read_named_extract(spark, folder, "customer_deliveries"), apps._deliveries(spark, folder)
    jobs.update_from_deliveries(never, *raw, customers, orders.where("batch_id <> 15"))
    jobs.update_from_deliveries(wh, *raw, customers, orders)
    want = _contents(never)
    jobs.withdraw_delivery(wh, orders, 15)
    assert _contents(wh) == want
    for again in (lambda: jobs.withdraw_delivery(wh, orders, 15), lambda: jobs.withdraw_delivery(wh, orders, 999)):
        again()
        assert canon(spark_rows(wh.read(*jobs.FCT_ORDERS))) == want[jobs.FCT_ORDERS]
    jobs.update_from_deliveries(wh, *raw, customers, orders)
    assert _contents(wh) == want


def test_a_damaged_table_does_not_hide_the_others(spark, warehouse):
    folder = data_dir()
    jobs.refresh_from_folder(warehouse, folder, raise_on_failure=False)
    parts = jobs.inspect_stored_warehouse(spark, warehouse.root)
    counts = {r["table_name"]: r["n_rows"] for r in parts["tables"].collect()}
    assert counts["analytics.fct_orders"] == apps._orders(spark, folder).count() and len(counts) == 6
    assert parts["dim_customers"].count() == parts["fct_orders"].count() == 5
    revenue = [r["total_revenue"] for r in parts["top_customers"].collect()]
    report = warehouse.read(*jobs.RPT_CUSTOMER_REVENUE)
    assert revenue == [r[0] for r in report.select("total_revenue").orderBy(F.desc("total_revenue")).limit(10).collect()]

    nowhere = warehouse.current(*jobs.DIM_CUSTOMERS)
    warehouse.commit([type(nowhere)(nowhere.namespace, nowhere.table, "9", f"{nowhere.path}-gone", nowhere.schema)], register=False)
    parts = jobs.inspect_stored_warehouse(spark, warehouse.root)
    assert parts["dim_customers"].columns == ["part", "error"]
    assert parts["fct_orders"].count() == 5 and parts["top_customers"].count() == 10


@pytest.mark.parametrize("batch_id", [15])
def test_withdrawal_job(spark, batch_id):
    fact = apps.withdraw_delivery(spark, data_dir(), batch_id)
    others = apps._deliveries(spark, data_dir()).where(F.col("batch_id") != batch_id).select("order_id")
    known = apps._orders(spark, data_dir()).select("order_id").unionByName(others)
    assert fact.where("order_id IS NOT NULL").join(known, "order_id", "left_anti").isEmpty()


def test_a_faulty_delivery_is_searched_once(spark, warehouse, monkeypatch):
    folder = data_dir()
    raw, orders = (apps._customers(spark, folder), apps._orders(spark, folder)), apps._deliveries(spark, folder)
    jobs.update_from_deliveries(warehouse, *raw, apps.read_named_extract(spark, folder, "customer_deliveries"), orders)
    searched = []
    monkeypatch.setattr(jobs, "without_keys", lambda target, batch: searched.append(batch) or without_keys(target, batch))
    jobs.withdraw_delivery(warehouse, orders, 15)
    plans = [batch._jdf.queryExecution().executedPlan().toString() for batch in searched]
    assert len(plans) == 1 and "FileScan" not in plans[0]
