"""Physical plans stay on the JVM, push filters and columns to Parquet, aggregate before
joining and use a bounded top-k."""

from __future__ import annotations

import re

import pytest

from quayside import apps
from quayside.operators import marts, staging
from quayside.sources.extracts import read_named_extract
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

READ_ONLY_JOBS = [
    apps.revenue_orders, apps.customer_order_totals, apps.flag_eu_customers, apps.clean_text_customers,
    apps.top_customers, apps.latest_revenue_days, apps.revenue_by_country, apps.eu_revenue_share,
    apps.monthly_revenue, apps.status_summary, apps.customers_without_revenue, apps.daily_revenue_by_country,
    apps.revenue_reconciliation, apps.customer_key_conflicts, apps.check_unique_customer_id,
    apps.check_order_customer_exists, apps.check_stg_order_customer_exists, apps.check_accepted_status,
    apps.check_daily_revenue_not_null, apps.incremental_slice, apps.incremental_missed_rows,
    apps.approx_distinct_customers_by_day, apps.approx_amount_quantiles_by_day, apps.frequent_customers,
    apps.inject_orphans,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_in_plan(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(apps.check_not_null_order_id(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNull(order_id)]" in plan
    daily = _plan(apps.latest_revenue_days(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<order_date:string,amount:double,status:string>" in daily


def test_customer_report_aggregates_before_joining(spark):
    df = apps.top_customers(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join")
    agg_at = plan.find("Aggregate [customer_id")
    assert join_at != -1 and agg_at > join_at  # the aggregate is below (printed after) the join
    assert "TakeOrderedAndProject" in _plan(df)


def test_customer_report_shuffles_orders_once_without_broadcasts(spark):
    """Often repeated dimension keys and all others look up the same aggregated orders, whose
    partitioning by customer feeds both joins from one exchange."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        folder = data_dir("sf0.001")
        dim = marts.dim_customers(staging.stg_customers(read_named_extract(spark, folder, "raw_customers")))
        fct = marts.fct_orders(staging.stg_orders(read_named_extract(spark, folder, "raw_orders")))
        df = marts.rpt_customer_revenue(dim, fct)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert re.search(r"ReusedExchange \[customer_id#\d+, count", plan)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
