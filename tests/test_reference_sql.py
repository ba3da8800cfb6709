"""Every job with an exact answer gives the same rows as its reference SQL in DuckDB.

Runs on the smallest generated folder and on the folder of odd rows (NULL keys, repeated
rows and keys, dirty text)."""

from __future__ import annotations

import pytest

from quayside import apps
from quayside.operators import incremental, marts, profiling, quality, reports, sketches, staging
from quayside.plans import jobs
from quayside.streaming import jobs as streams
from tests.helpers import assert_same_rows

CASES = [
    (apps.load_raw_tables, jobs.LOAD_RAW_TABLES_SQL),
    (apps.build_stg_customers, marts.STG_CUSTOMERS_VIEW_SQL),
    (apps.build_stg_orders, marts.STG_ORDERS_VIEW_SQL),
    (apps.build_dim_customers, marts.DIM_CUSTOMERS_SQL),
    (apps.build_fct_orders, marts.FCT_ORDERS_SQL),
    (apps.build_rpt_customer_revenue, marts.RPT_CUSTOMER_REVENUE_SQL),
    (apps.build_rpt_daily_revenue, marts.RPT_DAILY_REVENUE_SQL),
    (apps.run_declared_checks, quality.RUN_DECLARED_CHECKS_SQL),
    (apps.run_extended_checks, quality.RUN_EXTENDED_CHECKS_SQL),
    (apps.refresh_warehouse, quality.RUN_DECLARED_CHECKS_SQL),
    (apps.incremental_fct_orders, incremental.INCREMENTAL_FCT_ORDERS_SQL),
    (apps.rerun_incremental_fct_orders, incremental.INCREMENTAL_FCT_ORDERS_SQL),
    (apps.refresh_warehouse_incremental, jobs.REFRESH_WAREHOUSE_INCREMENTAL_SQL),
    (apps.reopen_warehouse, jobs.REOPEN_WAREHOUSE_SQL),
    (apps.run_demo_flow, quality.DEMO_FLOW_CHECKS_SQL),
    (apps.table_row_counts, jobs.TABLE_ROW_COUNTS_SQL),
    (apps.revenue_orders, marts.REVENUE_ORDERS_SQL),
    (apps.customer_order_totals, marts.CUSTOMER_ORDER_TOTALS_SQL),
    (apps.flag_eu_customers, staging.FLAG_EU_CUSTOMERS_SQL),
    (apps.dim_customers_with_eu_flag, marts.DIM_CUSTOMERS_WITH_EU_FLAG_SQL),
    (apps.clean_text_customers, staging.CLEAN_TEXT_CUSTOMERS_SQL),
    (apps.clean_customer_revenue, marts.CLEAN_CUSTOMER_REVENUE_SQL),
    (apps.top_customers, reports.TOP_CUSTOMERS_SQL),
    (apps.latest_revenue_days, reports.LATEST_REVENUE_DAYS_SQL),
    (apps.check_unique_customer_id, quality.CHECK_UNIQUE_CUSTOMER_ID_SQL),
    (apps.check_not_null_customer_id, quality.CHECK_NOT_NULL_CUSTOMER_ID_SQL),
    (apps.check_unique_order_id, quality.CHECK_UNIQUE_ORDER_ID_SQL),
    (apps.check_not_null_order_id, quality.CHECK_NOT_NULL_ORDER_ID_SQL),
    (apps.check_not_null_order_customer_id, quality.CHECK_NOT_NULL_ORDER_CUSTOMER_ID_SQL),
    (apps.check_order_customer_exists, quality.CHECK_ORDER_CUSTOMER_EXISTS_SQL),
    (apps.check_accepted_status, quality.CHECK_ACCEPTED_STATUS_SQL),
    (apps.check_daily_revenue_not_null, quality.CHECK_DAILY_REVENUE_NOT_NULL_SQL),
    (apps.check_daily_revenue_non_negative, quality.CHECK_DAILY_REVENUE_NON_NEGATIVE_SQL),
    (apps.check_stg_order_customer_exists, quality.CHECK_STG_ORDER_CUSTOMER_EXISTS_SQL),
    (apps.incremental_slice, incremental.INCREMENTAL_SLICE_SQL),
    (apps.upsert_orders_by_key, incremental.UPSERT_ORDERS_BY_KEY_SQL),
    (apps.incremental_missed_rows, incremental.INCREMENTAL_MISSED_ROWS_SQL),
    (apps.revenue_reconciliation, reports.REVENUE_RECONCILIATION_SQL),
    (apps.revenue_by_country, reports.REVENUE_BY_COUNTRY_SQL),
    (apps.eu_revenue_share, reports.EU_REVENUE_SHARE_SQL),
    (apps.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    (apps.status_summary, reports.STATUS_SUMMARY_SQL),
    (apps.quarantine_raw_orders, quality.QUARANTINE_RAW_ORDERS_SQL),
    (apps.customer_key_conflicts, quality.CUSTOMER_KEY_CONFLICTS_SQL),
    (apps.stream_upsert_fct_orders, streams.STREAM_UPSERT_RESULT_SQL),
    (apps.stream_daily_revenue, marts.RPT_DAILY_REVENUE_SQL),
    (apps.stream_check_counts, quality.RAW_ORDER_CHECKS_SQL),
    (apps.stream_quarantine_deliveries, quality.QUARANTINE_DELIVERIES_SQL),
    (apps.stream_customer_revenue, streams.STREAM_CUSTOMER_REVENUE_SQL),
    (apps.replay_deliveries, incremental.REPLAY_DELIVERIES_SQL),
    (apps.build_customer_revenue_with_ancestors, marts.RPT_CUSTOMER_REVENUE_SQL),
    (apps.run_checks_for_table, quality.RUN_CHECKS_FOR_DAILY_REVENUE_SQL),
    (apps.customers_without_revenue, reports.CUSTOMERS_WITHOUT_REVENUE_SQL),
    (apps.daily_revenue_by_country, reports.DAILY_REVENUE_BY_COUNTRY_SQL),
    (apps.frequent_customers, sketches.FREQUENT_CUSTOMERS_SQL),
    (apps.signup_cohort_revenue, reports.SIGNUP_COHORT_REVENUE_SQL),
    (apps.delivery_batch_profile, profiling.DELIVERY_BATCH_PROFILE_SQL),
    (apps.status_transitions, profiling.STATUS_TRANSITIONS_SQL),
    (apps.orders_before_signup, quality.ORDERS_BEFORE_SIGNUP_SQL),
    (apps.revenue_amount_violations, quality.REVENUE_AMOUNT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)
