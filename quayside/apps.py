"""Ready-to-run jobs over a delivery folder.

Every function takes a SparkSession and the folder that holds the raw extracts
(raw_customers.parquet, raw_orders.parquet, order_deliveries.parquet) and returns a
DataFrame. Jobs that write tables use the session's warehouse (`Warehouse.default`: the
`spark.quayside.warehouse.dir` setting, else a folder inside the cluster's shared
`spark.checkpoint.dir`). They are what the command line runs and what a scheduler would call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import history, incremental, marts, profiling, quality, reports, sketches, staging, synthetic, versions
from quayside.plans import jobs, upkeep
from quayside.plans.warehouse import Warehouse, new_version
from quayside.sources.extracts import extract_path, read_named_extract, stream_extract
from quayside.sources.schemas import ORDER_DELIVERIES, RAW_ORDERS
from quayside.streaming import jobs as streams

LAST_DAY = "2026-06-30"  # as-of day of generated tables where the extracts have no dates
WAREHOUSE_TABLES = (
    "raw_customers", "raw_orders", "stg_customers", "stg_orders",
    "dim_customers", "fct_orders", "rpt_customer_revenue", "rpt_daily_revenue",
)

# ------------------------------------------------------------------ inputs


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_named_extract(spark, folder, "raw_customers")


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_named_extract(spark, folder, "raw_orders")


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_named_extract(spark, folder, "order_deliveries")


def _stg_customers(spark, folder, clean_names=False) -> DataFrame:
    return staging.stg_customers(_customers(spark, folder), clean_names=clean_names)


def _stg_orders(spark, folder) -> DataFrame:
    return staging.stg_orders(_orders(spark, folder))


def _dim(spark, folder, clean_names=False) -> DataFrame:
    return marts.dim_customers(_stg_customers(spark, folder, clean_names))


def _fct(spark, folder) -> DataFrame:
    return marts.fct_orders(_stg_orders(spark, folder))


def _report(spark, folder) -> DataFrame:
    return marts.rpt_customer_revenue(_dim(spark, folder), _fct(spark, folder))


def _daily(spark, folder) -> DataFrame:
    return marts.rpt_daily_revenue(_fct(spark, folder))


def _model_frames(spark, folder, *, daily: bool = False) -> dict[str, DataFrame]:
    """Raw, staging and mart frames as the check suites name them, built from the extracts."""
    c, o = _customers(spark, folder), _orders(spark, folder)
    stg_c, stg_o = staging.stg_customers(c), staging.stg_orders(o)
    frames = {
        "raw_customers": c,
        "raw_orders": o,
        "stg_customers": stg_c,
        "stg_orders": stg_o,
        "dim_customers": marts.dim_customers(stg_c),
        "fct_orders": marts.fct_orders(stg_o),
    }
    if daily:
        frames["rpt_daily_revenue"] = marts.rpt_daily_revenue(frames["fct_orders"])
    return frames


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.default(spark)


def _build_fact(wh: Warehouse, spark, folder) -> DataFrame:
    return wh.write_table(_fct(spark, folder), *jobs.FCT_ORDERS, note="build")


def _refresh(wh: Warehouse, spark, folder) -> DataFrame:
    """refresh_warehouse, returning the check summary whether or not a check failed."""
    try:
        return jobs.refresh_from_folder(wh, folder)
    except quality.ChecksFailed as failed:
        return failed.summary


def _stream_name(kind: str, name: str | None) -> str:
    """The name under which a stream keeps its progress: a given one, which it resumes, or a new one."""
    return name or f"{kind}-{new_version()}"


def _as_of(spark, folder) -> str:
    """The as-of day for generated tables: the latest order day of the raw extract."""
    latest = _orders(spark, folder).agg(F.max("order_date")).first()[0]
    return latest or LAST_DAY


# ------------------------------------------------------------------ load and build


def load_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load both raw extracts into the raw namespace, replacing earlier contents."""
    return jobs.load_raw_extracts(_warehouse(spark), folder)


def build_stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customers one to one and publish them as the view stg_customers."""
    stg = _stg_customers(spark, folder)
    stg.createOrReplaceTempView("stg_customers")
    return stg


def build_stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Type orders one to one and publish them as the view stg_orders."""
    stg = _stg_orders(spark, folder)
    stg.createOrReplaceTempView("stg_orders")
    return stg


def build_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write analytics.dim_customers from cleaned customers."""
    return _warehouse(spark).write_table(_dim(spark, folder), *jobs.DIM_CUSTOMERS, note="build")


def build_fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write analytics.fct_orders from typed orders, every status included."""
    return _build_fact(_warehouse(spark), spark, folder)


def build_rpt_customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write analytics.rpt_customer_revenue: revenue per dimension row, zero-filled."""
    return _warehouse(spark).write_table(_report(spark, folder), *jobs.RPT_CUSTOMER_REVENUE, note="build")


def build_rpt_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write analytics.rpt_daily_revenue: revenue orders per order date."""
    return _warehouse(spark).write_table(_daily(spark, folder), *jobs.RPT_DAILY_REVENUE, note="build")


def build_customer_revenue_with_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw, then rebuild the customer report and its ancestors only."""
    wh = _warehouse(spark)
    jobs.load_raw_extracts(wh, folder)
    return jobs.build_customer_revenue_with_ancestors(wh)


def dim_customers_with_eu_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Write dim_customers with the is_eu flag carried from staging."""
    stg = staging.flag_eu_customers(_stg_customers(spark, folder))
    dim = marts.dim_customers(stg, with_eu_flag=True)
    return _warehouse(spark).write_table(dim, *jobs.DIM_CUSTOMERS, note="build with is_eu")


def clean_customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write dim_customers and rpt_customer_revenue built through text-normalised staging."""
    wh = _warehouse(spark)
    dim_ref, dim = wh.stage(_dim(spark, folder, clean_names=True), *jobs.DIM_CUSTOMERS)
    rpt_ref, rpt = wh.stage(marts.rpt_customer_revenue(dim, _fct(spark, folder)), *jobs.RPT_CUSTOMER_REVENUE)
    wh.commit([dim_ref, rpt_ref], note="build with clean text")
    return rpt


# ------------------------------------------------------------------ operators without writes


def revenue_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of the fact that count as revenue: stored status exactly paid or shipped."""
    return marts.revenue_orders(_fct(spark, folder))


def customer_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact customer key (NULL included): revenue order count, revenue, first and last day."""
    return marts.customer_order_totals(marts.revenue_orders(_fct(spark, folder)))


def flag_eu_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers with is_eu from the staged country (NULL country gives NULL)."""
    return staging.flag_eu_customers(_stg_customers(spark, folder))


def clean_text_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers staged with lower-cased, trimmed names and email (applying it twice changes nothing)."""
    return staging.clean_text_customers(_customers(spark, folder))


def preview_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Any five rows of the customer dimension."""
    return reports.preview(_dim(spark, folder), 5)


def preview_fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Any five rows of the order fact."""
    return reports.preview(_fct(spark, folder), 5)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customer report rows with the highest revenue, highest first."""
    return reports.top_customers(_report(spark, folder), 10)


def latest_revenue_days(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most recent days of the daily revenue report."""
    return reports.latest_revenue_days(_daily(spark, folder), 10)


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customer revenue rolled up to the stored country code."""
    return reports.revenue_by_country(_report(spark, folder))


def eu_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of EU-flagged, other and unknown-country customers, with shares of the total."""
    return reports.eu_revenue_share(_report(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue rolled up to calendar months."""
    return reports.monthly_revenue(_daily(spark, folder))


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and amount per stored status, and whether the status counts as revenue."""
    return reports.status_summary(_fct(spark, folder))


def customers_without_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension customers with no paid or shipped order."""
    return reports.customers_without_revenue(_dim(spark, folder), _fct(spark, folder))


def daily_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order day and customer country, for orders of dimension customers."""
    return reports.daily_revenue_by_country(_dim(spark, folder), _fct(spark, folder))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Customer versus daily revenue totals, with the gap split into unmatched orders and repeated customers."""
    dim, fct = _dim(spark, folder), _fct(spark, folder)
    return reports.revenue_reconciliation(
        dim, fct, marts.rpt_customer_revenue(dim, fct), marts.rpt_daily_revenue(fct)
    )


def signup_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer signup month and order month."""
    return reports.signup_cohort_revenue(_dim(spark, folder), _fct(spark, folder))


def delivery_batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery batch: rows, NULL keys, new and restated orders, rows taken or skipped by the date rule."""
    return profiling.delivery_batch_profile(_deliveries(spark, folder), _fct(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of stored status versus delivered status for restated orders."""
    return profiling.status_transitions(_deliveries(spark, folder), _fct(spark, folder))


def orders_before_signup(spark: SparkSession, folder: str) -> DataFrame:
    """Orders dated before the earliest signup day of their customer."""
    return quality.orders_before_signup(_fct(spark, folder), _dim(spark, folder))


def revenue_amount_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Paid or shipped orders with a NULL, zero or negative amount, with the reason."""
    return quality.revenue_amount_violations(_fct(spark, folder))


def customer_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys sent with differing contents, with row and version counts."""
    return quality.customer_key_conflicts(_customers(spark, folder))


def approx_distinct_customers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers with revenue orders per day (HyperLogLog++)."""
    return sketches.approx_distinct_customers_by_day(_fct(spark, folder))


def approx_amount_quantiles_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of revenue amounts per day."""
    return sketches.approx_amount_quantiles_by_day(_fct(spark, folder))


def frequent_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers holding at least 1 % of revenue orders, such as shared guest accounts."""
    return sketches.frequent_customers(_fct(spark, folder))


# ------------------------------------------------------------------ checks


def check_unique_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer keys found on more than one row, with their counts."""
    return quality.check_unique(_customers(spark, folder), "customer_id")


def check_not_null_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer rows without a key."""
    return quality.check_not_null(_customers(spark, folder), "customer_id")


def check_unique_order_id(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order keys found on more than one row, with their counts."""
    return quality.check_unique(_orders(spark, folder), "order_id")


def check_not_null_order_id(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows without a key."""
    return quality.check_not_null(_orders(spark, folder), "order_id")


def check_not_null_order_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows without a customer key."""
    return quality.check_not_null(_orders(spark, folder), "customer_id")


def check_order_customer_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders whose customer key matches no raw customer exactly."""
    return quality.check_relationships(_orders(spark, folder), "customer_id", _customers(spark, folder), "customer_id")


def check_stg_order_customer_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders whose customer key matches no staged customer."""
    return quality.check_relationships(
        _stg_orders(spark, folder), "customer_id", _stg_customers(spark, folder), "customer_id"
    )


def check_accepted_status(spark: SparkSession, folder: str) -> DataFrame:
    """Unlisted raw status values (case and spaces matter), with their counts."""
    return quality.check_accepted_values(_orders(spark, folder), "status", quality.ACCEPTED_STATUSES)


def check_daily_revenue_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """One row per daily report row and column that is NULL."""
    return quality.check_not_null_columns(_daily(spark, folder), ["order_date", "nb_orders", "total_revenue"])


def check_daily_revenue_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Days of the daily report with negative revenue."""
    return quality.check_rule(_daily(spark, folder), F.col("total_revenue") < 0)


def run_declared_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 declared checks on raw, staging and mart tables, one summary row each."""
    return quality.run_checks(_model_frames(spark, folder), quality.DECLARED_CHECKS)


def run_extended_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The declared checks plus the four daily revenue checks."""
    return quality.run_checks(_model_frames(spark, folder, daily=True), quality.EXTENDED_CHECKS)


def run_checks_for_table(spark: SparkSession, folder: str, table_name: str = "rpt_daily_revenue") -> DataFrame:
    """The checks of one table only (default: the daily revenue report)."""
    checks = quality.checks_for_table(table_name, quality.EXTENDED_CHECKS)
    return quality.run_checks(_model_frames(spark, folder, daily=True), checks)


def quarantine_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Split raw orders into quality.clean_orders and quality.quarantined_orders."""
    wh = _warehouse(spark)
    stored = jobs.quarantine_orders(wh, _orders(spark, folder), _customers(spark, folder))
    return stored[jobs.QUARANTINED_ORDERS]


# ------------------------------------------------------------------ whole jobs


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load, stage, build every mart, then run the declared checks; returns their summary."""
    return _refresh(_warehouse(spark), spark, folder)


def refresh_warehouse_from_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The customer report of a warehouse built from valid customers and orders only."""
    return jobs.refresh_from_valid_rows(_warehouse(spark), _customers(spark, folder), _orders(spark, folder))


def refresh_warehouse_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """As refresh_warehouse, with the fact then updated from order_deliveries."""
    wh = _warehouse(spark)
    try:
        return jobs.refresh_warehouse_incremental(
            wh,
            _customers(spark, folder),
            _orders(spark, folder),
            incremental.typed_extract(_deliveries(spark, folder)),
        )
    except quality.ChecksFailed as failed:
        return failed.summary


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse, then list every table and view with its row count."""
    wh = _warehouse(spark)
    _refresh(wh, spark, folder)
    frames = jobs.warehouse_frames(wh)
    return reports.table_row_counts({n: frames[n] for n in WAREHOUSE_TABLES})


def profile_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse, then describe every column of its tables and views."""
    wh = _warehouse(spark)
    _refresh(wh, spark, folder)
    frames = jobs.warehouse_frames(wh)
    return profiling.profile_columns({n: frames[n] for n in WAREHOUSE_TABLES})


def reopen_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse, then open it from storage in a new session."""
    wh = _warehouse(spark)
    _refresh(wh, spark, folder)
    _, listing = jobs.reopen_warehouse(spark.newSession(), wh.root)
    return listing


def incremental_fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load the deliveries dated after the fact's latest order day into a new fact version."""
    wh = _warehouse(spark)
    extract = incremental.typed_extract(_deliveries(spark, folder))
    updated = incremental.apply_incremental(_fct(spark, folder), extract)
    return wh.write_table(updated, *jobs.FCT_ORDERS, note="incremental")


def rerun_incremental_fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental fact load twice with the same deliveries; the second adds nothing."""
    wh = _warehouse(spark)
    incremental_fct_orders(spark, folder)
    return jobs.incremental_fct_orders(wh, incremental.typed_extract(_deliveries(spark, folder)))


def incremental_slice(spark: SparkSession, folder: str, lookback_days: int = 0) -> DataFrame:
    """Delivery rows dated after the fact's latest order day (optional look-back)."""
    return incremental.incremental_slice(
        incremental.typed_extract(_deliveries(spark, folder)), _fct(spark, folder), lookback_days
    )


def upsert_orders_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all deliveries into the fact by order key and store the new version."""
    merged = incremental.replace_by_key(_fct(spark, folder), incremental.typed_extract(_deliveries(spark, folder)))
    return _warehouse(spark).write_table(merged, *jobs.FCT_ORDERS, note="upsert")


def incremental_missed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery rows a strict date-based load skips, with the reason."""
    return incremental.missed_rows(_deliveries(spark, folder), _fct(spark, folder))


def replay_deliveries(spark: SparkSession, folder: str, resume: bool = False) -> DataFrame:
    """Build the fact, then apply delivery batches in order with a moving date mark.

    With resume, a stored fact is kept and the replay goes on at the first batch not applied.
    """
    wh = _warehouse(spark)
    if not (resume and wh.exists(*jobs.FCT_ORDERS)):
        _build_fact(wh, spark, folder)
    return jobs.replay_deliveries(wh, _deliveries(spark, folder))


# ------------------------------------------------------------------ deliveries and history


def build_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every customer, with the times from and to which it was valid."""
    dated = history.customer_history(
        _customers(spark, folder), read_named_extract(spark, folder, "customer_deliveries")
    )
    return _warehouse(spark).write_table(dated, *jobs.CUSTOMER_HISTORY, note="history")


def _updated(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> tuple[Warehouse, DataFrame]:
    wh = wh or _warehouse(spark)
    customers = read_named_extract(spark, folder, "customer_deliveries")
    raw = _customers(spark, folder), _orders(spark, folder)
    return wh, jobs.update_from_deliveries(wh, *raw, customers, _deliveries(spark, folder))


def update_warehouse_from_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The customer report after all customer and order deliveries were applied."""
    return _updated(spark, folder)[1]


def update_reports_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The customer report kept current from changed orders; the fact is merged without a shuffle."""
    wh = _warehouse(spark)
    upkeep.start_upkeep(wh, _dim(spark, folder), _fct(spark, folder))
    return upkeep.apply_delivery(wh, _deliveries(spark, folder))


def _typed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_orders(_deliveries(spark, folder), keep=["batch_id", "extracted_at"])


def daily_revenue_after_each_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The daily revenue report as it stood before any delivery and after every one."""
    reports = versions.daily_revenue_versions(_fct(spark, folder), _typed_deliveries(spark, folder))
    return _warehouse(spark).write_table(reports, *jobs.DAILY_REVENUE_VERSIONS, note="deliveries")


def order_checks_after_each_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Failures of the order checks before any delivery and after every one, with the change."""
    later = read_named_extract(spark, folder, "customer_deliveries")
    keys = _customers(spark, folder).select("customer_id").unionByName(later.select("customer_id"))
    return versions.order_check_versions(_fct(spark, folder), _typed_deliveries(spark, folder), keys)


def export_fact_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that other systems must delete and insert to follow the fact since the first extract."""
    latest = history.latest_deliveries(_typed_deliveries(spark, folder))
    return _warehouse(spark).write_table(versions.net_changes(_fct(spark, folder), latest), *jobs.FACT_CHANGES, note="export")


def explain_daily_revenue_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, what changed revenue after the first extract: new, gained, lost or repriced orders."""
    latest = history.latest_deliveries(_typed_deliveries(spark, folder))
    return versions.revenue_change_reasons(_fct(spark, folder), latest)


def revenue_by_country_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per country where the customer was registered when ordering."""
    wh, _ = _updated(spark, folder)
    return history.revenue_by_country_at_order(wh.read(*jobs.FCT_ORDERS), wh.read(*jobs.CUSTOMER_HISTORY))


def reconcile_landed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery batch, order records that landed but were not loaded, and the reverse."""
    return profiling.reconcile_deliveries(read_named_extract(spark, folder, "delivery_arrivals"), _deliveries(spark, folder))


def delivery_arrival_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery batch, how many records arrived only after records of a later batch."""
    return history.late_arrivals(read_named_extract(spark, folder, "delivery_arrivals"))


def withdraw_delivery(spark: SparkSession, folder: str, batch_id: int = 15) -> DataFrame:
    """The fact without one faulty delivery, taken out after all deliveries were applied.

    It has a warehouse of its own, as the delivery stays withdrawn from it.
    """
    wh = Warehouse(spark, f"{_warehouse(spark).root}/withdrawal-{new_version()}")
    _updated(spark, folder, wh)
    return jobs.withdraw_delivery(wh, _deliveries(spark, folder), batch_id)


def inspect_stored_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best customers as an incrementally refreshed warehouse has them stored."""
    refresh_warehouse_incremental(spark, folder)
    return jobs.inspect_stored_warehouse(spark.newSession(), _warehouse(spark).root)["top_customers"]


def check_stored_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """All checks on the stored warehouse that an incremental refresh has left, in a new session."""
    refresh_warehouse_incremental(spark, folder)
    return jobs.check_stored_warehouse(spark.newSession(), _warehouse(spark).root)


def rebuild_daily_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report alone, rebuilt after deliveries have moved the stored fact on."""
    wh = _warehouse(spark)
    _refresh(wh, spark, folder)
    jobs.incremental_fct_orders(wh, incremental.typed_extract(_deliveries(spark, folder)))
    return jobs.rebuild_daily_revenue(wh)


# ------------------------------------------------------------------ synthetic tables


def generate_customers(
    spark: SparkSession, folder: str, customers: int | None = None, seed: int = 42, as_of: str | None = None
) -> DataFrame:
    """Generated customers, which replace raw_customers.

    By default there are as many as that table has rows, signed up until its latest signup day.
    """
    if customers is None or as_of is None:
        found = _customers(spark, folder).agg(F.count(F.lit(1)), F.max("signup_date")).first()
        customers, as_of = found[0] if customers is None else customers, as_of or str(found[1] or LAST_DAY)
    generated = synthetic.generate_customers(spark, customers, seed, as_of=as_of)
    return _warehouse(spark).write_table(generated, *jobs.RAW_CUSTOMERS_TABLE, note="generate")


def generate_orders(
    spark: SparkSession, folder: str, orders: int | None = None, customers: int | None = None, seed: int = 42, as_of: str | None = None
) -> DataFrame:
    """Generated orders, which replace raw_orders.

    By default there are as many as that table has rows, up to its latest order day, and a tenth
    as many customers.
    """
    if orders is None or as_of is None:
        found = _orders(spark, folder).agg(F.count(F.lit(1)), F.max("order_date")).first()
        orders, as_of = found[0] if orders is None else orders, as_of or found[1] or LAST_DAY
    generated = synthetic.generate_orders(spark, orders, customers or orders // 10 + 1, seed, as_of=as_of)
    return _warehouse(spark).write_table(generated, *jobs.RAW_ORDERS_TABLE, note="generate")


def _generated(spark, folder, customers: int | None, orders: int | None, seed: int, as_of: str | None):
    """Customers and orders that fit together; sizes and day default to those of the extracts."""
    customers = _customers(spark, folder).count() if customers is None else customers
    orders = _orders(spark, folder).count() if orders is None else orders
    as_of = as_of or _as_of(spark, folder)
    return (
        synthetic.generate_customers(spark, customers, seed, as_of=as_of),
        synthetic.generate_orders(spark, orders, customers, seed, as_of=as_of),
    )


def inject_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders with 1 % of customer keys broken on purpose (prefixed with X)."""
    return synthetic.inject_orphans(_orders(spark, folder), 0.01, 42)


def run_demo_flow(
    spark: SparkSession, folder: str, customers: int | None = None, orders: int | None = None, seed: int = 42, as_of: str | None = None
) -> DataFrame:
    """Generate both raw tables, by default the size of the extracts; load them, build and check the warehouse."""
    generated = _generated(spark, folder, customers, orders, seed, as_of)
    return jobs.refresh_warehouse(_warehouse(spark), *generated, raise_on_failure=True)


def orphan_check_demo(
    spark: SparkSession,
    folder: str,
    fraction: float = 0.02,
    customers: int | None = None,
    orders: int | None = None,
    seed: int = 42,
    as_of: str | None = None,
) -> DataFrame:
    """Generate, break 2 % of order-customer links on purpose, load, and list the orphans."""
    customers, orders = _generated(spark, folder, customers, orders, seed, as_of)
    wh = _warehouse(spark)
    jobs.load_raw_tables(wh, customers, synthetic.inject_orphans(orders, fraction, seed))
    return quality.check_relationships(
        wh.read(*jobs.RAW_ORDERS_TABLE), "customer_id", wh.read(*jobs.RAW_CUSTOMERS_TABLE), "customer_id"
    )


# ------------------------------------------------------------------ streams


def stream_daily_revenue(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Daily revenue report kept current while raw orders stream in."""
    stream = stream_extract(spark, extract_path(folder, "raw_orders"), RAW_ORDERS)
    return streams.stream_daily_revenue(_warehouse(spark), stream, _stream_name("daily-revenue", name))


def stream_check_counts(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Failure counts of the five raw-order checks kept current while orders stream in."""
    stream = stream_extract(spark, extract_path(folder, "raw_orders"), RAW_ORDERS)
    return streams.stream_check_counts(
        _warehouse(spark), stream, _customers(spark, folder), _stream_name("check-counts", name)
    )


def stream_quarantine_deliveries(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Deliveries validated as they stream in; returns the quarantined rows with reasons."""
    stream = stream_extract(spark, extract_path(folder, "order_deliveries"), ORDER_DELIVERIES)
    _, bad = streams.stream_quarantine_deliveries(
        _warehouse(spark), stream, _customers(spark, folder), _stream_name("quarantine", name)
    )
    return bad


def stream_upsert_fct_orders(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Fact kept current from streamed deliveries by order key, latest extraction winning.

    A stream with a name keeps the stored fact, if there is one, and goes on where it stopped.
    """
    wh = _warehouse(spark)
    if not (name and wh.exists(*jobs.FCT_ORDERS)):
        _build_fact(wh, spark, folder)
    stream = stream_extract(spark, extract_path(folder, "order_deliveries"), ORDER_DELIVERIES)
    return streams.stream_upsert_fct_orders(wh, stream, _stream_name("upsert", name))


def stream_customer_revenue(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Customer revenue report rebuilt over the fact kept current from streamed deliveries.

    A stream with a name keeps the stored tables, if there are any, and goes on where it stopped.
    """
    wh = _warehouse(spark)
    if not (name and wh.exists(*jobs.DIM_CUSTOMERS) and wh.exists(*jobs.FCT_ORDERS)):
        wh.write_tables(
            {jobs.DIM_CUSTOMERS: _dim(spark, folder), jobs.FCT_ORDERS: _fct(spark, folder)}, note="build"
        )
    stream = stream_extract(spark, extract_path(folder, "order_deliveries"), ORDER_DELIVERIES)
    return streams.stream_customer_revenue(wh, stream, _stream_name("customer-revenue", name))
