"""Reports kept current from changed orders equal a full rebuild after every delivery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayside import apps
from quayside.operators import marts
from quayside.operators.totals import revenue_totals, updated_totals
from quayside.plans import jobs, upkeep
from quayside.sources.schemas import ORDERS
from tests.helpers import canon, spark_rows


def _same(got, want):
    assert canon(spark_rows(got)) == canon(spark_rows(want.select(got.columns)))


def test_reports_equal_a_rebuild_after_every_delivery(spark, warehouse, folder):
    upkeep.start_upkeep(warehouse, apps._dim(spark, folder), apps._fct(spark, folder), buckets=3)
    deliveries = apps._deliveries(spark, folder)
    for low, high in ((1, 1), (2, 2), (3, 15), (16, 30)):
        report = upkeep.apply_delivery(warehouse, deliveries.where(F.col("batch_id").between(low, high)), high)
        dim, fct = warehouse.read(*jobs.DIM_CUSTOMERS), warehouse.read(*jobs.FCT_ORDERS)
        _same(report, marts.rpt_customer_revenue(dim, fct))
        _same(warehouse.read(*jobs.RPT_DAILY_REVENUE), marts.rpt_daily_revenue(fct))
        versions = warehouse.history(*jobs.FCT_ORDERS).count()
        upkeep.apply_delivery(warehouse, deliveries.where(F.col("batch_id").between(low, high)), high)
        assert warehouse.history(*jobs.FCT_ORDERS).count() == versions
    apps.update_warehouse_from_deliveries(spark, folder)
    _same(fct, apps._warehouse(spark).read(*jobs.FCT_ORDERS))


def test_merge_does_not_shuffle_the_fact(spark, warehouse, folder):
    upkeep.start_upkeep(warehouse, apps._dim(spark, folder), apps._fct(spark, folder), buckets=3)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = warehouse.read_bucketed(*jobs.FCT_ORDERS)
        added = spark.createDataFrame([("O000001", "C1", None, 1.0, "paid")], ORDERS)
        plan = upkeep.merge_bucketed(fact, added, 3)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # One exchange brings the delivery's keys to the buckets, one its rows.
    assert plan.count("Exchange") == 2 and "Bucketed: true" in plan


@pytest.mark.parametrize("key", ["customer_id", "order_date"])
def test_totals_after_any_change_equal_new_totals(spark, key):
    """Orders made up for the test: first and last dates that go, parts of a cent, NULLs."""
    old = spark.sql("""SELECT * FROM VALUES
        ('O1', 'C1', DATE '2024-01-01', 10.10D, 'paid'), ('O2', 'C1', DATE '2024-01-02', 20.20D, 'paid'),
        ('O3', 'C1', DATE '2024-01-03', 0.30D, 'paid'), ('O4', 'C2', DATE '2024-01-02', 0.0012D, 'paid'),
        ('O5', 'C2', NULL, 5D, 'shipped'), ('O6', NULL, DATE '2024-01-05', NULL, 'paid'),
        ('O7', 'C3', DATE '2024-01-01', 7D, 'paid'), ('O8', 'C4', DATE '2024-01-09', 7D, 'created'),
        ('O9', 'C5', DATE '2024-01-07', NULL, 'paid') t(order_id, customer_id, order_date, amount, status)""")
    new = spark.sql("""SELECT * FROM VALUES
        ('O1', 'C1', DATE '2024-01-01', 10.10D, 'refunded'), ('O3', 'C1', DATE '2024-01-02', 0.40D, 'paid'),
        ('O4', 'C2', DATE '2024-01-02', 0.0017D, 'paid'), ('O6', 'C9', DATE '2024-01-05', 3D, 'paid'),
        ('O7', 'C3', DATE '2024-01-01', 7D, 'cancelled'), ('O8', 'C4', DATE '2024-01-09', 7D, 'paid'),
        ('N1', NULL, NULL, 1D, 'paid') t(order_id, customer_id, order_date, amount, status)""")
    removed = old.join(new.select("order_id"), "order_id", "left_semi")
    fact = old.join(new.select("order_id"), "order_id", "left_anti").unionByName(new)
    got = updated_totals(revenue_totals(old, key), removed, new, fact, key)
    _same(got, revenue_totals(fact, key))


def test_a_delivery_stores_the_rows_that_it_changes(spark, warehouse, folder):
    before = apps._fct(spark, folder)
    upkeep.start_upkeep(warehouse, apps._dim(spark, folder), before, buckets=3)
    upkeep.apply_delivery(warehouse, apps._deliveries(spark, folder))
    after = warehouse.read(*jobs.FCT_ORDERS).unionByName(warehouse.read(*upkeep.REMOVED_ORDERS))
    _same(after, before.unionByName(warehouse.read(*upkeep.ADDED_ORDERS)))
