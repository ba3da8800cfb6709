"""Warehouse jobs: load, build, check and incremental refresh.

Each job is straight-line code over DataFrame functions. Every table is written to a new
version and read back before the next step uses it, which cuts the lineage at each mart (a
lost executor recomputes from the stored table, not from the raw extract) and mirrors a
warehouse in which marts are tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators import history, marts, staging, validity
from quayside.operators.incremental import (
    apply_incremental,
    replace_by_key,
    taken_condition,
    typed_extract,
    without_keys,
)
from quayside.operators.incremental import INCREMENTAL_CTES
from quayside.operators.marts import MODELS_SQL
from quayside.operators.quality import (
    DECLARED_CHECK_ROWS,
    DECLARED_CHECKS,
    EXTENDED_CHECKS,
    Check,
    ChecksFailed,
    checks_sql,
    order_reasons,
    run_checks,
)
from quayside.operators.reports import preview, table_row_counts, top_customers
from quayside.operators.skew import computed_once, held_keys, split_by_possible_key, with_rare_key_flag
from quayside.functions.dates import iso_date
from quayside.plans.warehouse import ANALYTICS, RAW, TableRef, Warehouse
from quayside.sources.extracts import check_schema, read_named_extract
from quayside.sources.schemas import RAW_CUSTOMERS, RAW_ORDERS

RAW_CUSTOMERS_TABLE = (RAW, "raw_customers")
RAW_ORDERS_TABLE = (RAW, "raw_orders")
DIM_CUSTOMERS = (ANALYTICS, "dim_customers")
FCT_ORDERS = (ANALYTICS, "fct_orders")
RPT_CUSTOMER_REVENUE = (ANALYTICS, "rpt_customer_revenue")
RPT_DAILY_REVENUE = (ANALYTICS, "rpt_daily_revenue")

STAGING_VIEWS = ("stg_customers", "stg_orders")
WAREHOUSE_TABLES = (
    RAW_CUSTOMERS_TABLE,
    RAW_ORDERS_TABLE,
    DIM_CUSTOMERS,
    FCT_ORDERS,
    RPT_CUSTOMER_REVENUE,
    RPT_DAILY_REVENUE,
)

CLEAN_ORDERS = ("quality", "clean_orders")
QUARANTINED_ORDERS = ("quality", "quarantined_orders")
QUARANTINED_CUSTOMERS = ("quality", "quarantined_customers")
CUSTOMER_HISTORY = (ANALYTICS, "customer_history")
DELIVERIES_WITHOUT_KEY = ("quality", "deliveries_without_key")
CHECK_RESULTS = ("quality", "check_results")
WITHDRAWN_DELIVERIES = ("quality", "withdrawn_deliveries")
DAILY_REVENUE_VERSIONS = (ANALYTICS, "daily_revenue_versions")
FACT_CHANGES = ("exports", "fact_changes")

REPLAY_NOTE = "replay batch "


# ------------------------------------------------------------------ load


def load_raw_tables(wh: Warehouse, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Replace both raw tables (never append) and return (table_name, n_rows) of the stored rows.

    Both schemas are checked before anything is written, and both tables switch in one
    commit, so a bad delivery leaves the previous raw tables in place.
    """
    check_schema(customers, RAW_CUSTOMERS, "raw_customers")
    check_schema(orders, RAW_ORDERS, "raw_orders")
    stored = wh.write_tables({RAW_CUSTOMERS_TABLE: customers, RAW_ORDERS_TABLE: orders}, note="load")
    publish_staging_views(wh)
    return table_row_counts(
        {"raw_customers": stored[RAW_CUSTOMERS_TABLE], "raw_orders": stored[RAW_ORDERS_TABLE]}
    )


def load_raw_extracts(wh: Warehouse, folder: str) -> DataFrame:
    """Read raw_customers and raw_orders from a delivery folder and load them."""
    spark = wh.spark
    return load_raw_tables(
        wh,
        read_named_extract(spark, folder, "raw_customers"),
        read_named_extract(spark, folder, "raw_orders"),
    )


# ------------------------------------------------------------------ staging and marts


def publish_staging_views(
    wh: Warehouse, *, clean_names: bool = False, with_eu_flag: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(Re)create the session views stg_customers and stg_orders over the stored raw tables."""
    stg_c = staging.stg_customers(wh.read(*RAW_CUSTOMERS_TABLE), clean_names=clean_names)
    if with_eu_flag:
        stg_c = staging.flag_eu_customers(stg_c)
    stg_o = staging.stg_orders(wh.read(*RAW_ORDERS_TABLE))
    stg_c.createOrReplaceTempView("stg_customers")
    stg_o.createOrReplaceTempView("stg_orders")
    return stg_c, stg_o


def build_marts(
    wh: Warehouse,
    *,
    clean_names: bool = False,
    with_eu_flag: bool = False,
    include_daily: bool = True,
    fact: DataFrame | None = None,
) -> dict[tuple[str, str], DataFrame]:
    """Rebuild dim_customers, fct_orders and the reports from the stored raw tables.

    The dimension and the fact are written first; the reports are built from their stored
    rows; then all of them switch in one commit. With `fact`, that frame is the new fact
    instead of the staged orders. With include_daily False, rpt_daily_revenue is left as is.
    """
    stg_c, stg_o = publish_staging_views(wh, clean_names=clean_names, with_eu_flag=with_eu_flag)
    dim_ref, dim = wh.stage(marts.dim_customers(stg_c, with_eu_flag=with_eu_flag), *DIM_CUSTOMERS)
    fct_ref, fct = wh.stage(fact if fact is not None else marts.fct_orders(stg_o), *FCT_ORDERS)
    refs = [dim_ref, fct_ref]
    out = {DIM_CUSTOMERS: dim, FCT_ORDERS: fct}
    cr_ref, out[RPT_CUSTOMER_REVENUE] = wh.stage(marts.rpt_customer_revenue(dim, fct), *RPT_CUSTOMER_REVENUE)
    refs.append(cr_ref)
    if include_daily:
        dr_ref, out[RPT_DAILY_REVENUE] = wh.stage(marts.rpt_daily_revenue(fct), *RPT_DAILY_REVENUE)
        refs.append(dr_ref)
    wh.commit(refs, note="build")
    return out


def rebuild_reports(wh: Warehouse) -> dict[tuple[str, str], DataFrame]:
    """Rebuild both reports from the stored dimension and fact."""
    dim, fct = wh.read(*DIM_CUSTOMERS), wh.read(*FCT_ORDERS)
    return wh.write_tables(
        {
            RPT_CUSTOMER_REVENUE: marts.rpt_customer_revenue(dim, fct),
            RPT_DAILY_REVENUE: marts.rpt_daily_revenue(fct),
        },
        note="reports",
    )


def warehouse_frames(wh: Warehouse) -> dict[str, DataFrame]:
    """Every stored table and staging view by name, as the checks address them."""
    spark = wh.spark
    frames = {t: wh.read(ns, t) for ns, t in WAREHOUSE_TABLES if wh.exists(ns, t)}
    for view in STAGING_VIEWS:
        if spark.catalog.tableExists(view):
            frames[view] = spark.table(view)
    return frames


# ------------------------------------------------------------------ checks


def run_warehouse_checks(
    wh: Warehouse, checks: Sequence[Check] = DECLARED_CHECKS, *, raise_on_failure: bool = False
) -> DataFrame:
    """Run a check suite over the stored tables and the staging views."""
    return run_checks(warehouse_frames(wh), checks, raise_on_failure=raise_on_failure)


def run_extended_checks(wh: Warehouse) -> DataFrame:
    return run_warehouse_checks(wh, EXTENDED_CHECKS)


def quarantine_orders(wh: Warehouse, orders: DataFrame, customers: DataFrame) -> dict[tuple[str, str], DataFrame]:
    """Validate orders row by row and write quality.clean_orders and quality.quarantined_orders.

    Rows are validated in one pass and written once, split by a quarantine flag, so neither
    a second validation nor a cache of the whole order table is needed. Together the two
    tables hold every input row exactly as often as it occurs.
    """
    validated = order_reasons(orders, customers).withColumn("quarantined", F.size("reasons") > 0)
    split = wh.stage_split(
        validated,
        "quarantined",
        {
            False: (*CLEAN_ORDERS, list(orders.columns)),
            True: (*QUARANTINED_ORDERS, list(orders.columns) + ["reasons"]),
        },
    )
    wh.commit([split[False][0], split[True][0]], note="quarantine")
    return {CLEAN_ORDERS: split[False][1], QUARANTINED_ORDERS: split[True][1]}


# ------------------------------------------------------------------ whole jobs


def refresh_warehouse(
    wh: Warehouse, customers: DataFrame, orders: DataFrame, *, raise_on_failure: bool = True
) -> DataFrame:
    """Load raw, publish staging, rebuild all marts, then run the declared checks.

    Checks run after publishing and do not block it: on a failure the tables stay in place
    and ChecksFailed carries the summary. A load or build error stops the job earlier.
    """
    load_raw_tables(wh, customers, orders)
    build_marts(wh)
    return run_warehouse_checks(wh, DECLARED_CHECKS, raise_on_failure=raise_on_failure)


def refresh_from_folder(wh: Warehouse, folder: str, *, raise_on_failure: bool = True) -> DataFrame:
    spark = wh.spark
    return refresh_warehouse(
        wh,
        read_named_extract(spark, folder, "raw_customers"),
        read_named_extract(spark, folder, "raw_orders"),
        raise_on_failure=raise_on_failure,
    )


def load_valid_rows(wh: Warehouse, customers: DataFrame, orders: DataFrame) -> None:
    """Replace the raw tables by the valid records of both extracts, each once.

    All other rows go to quality.quarantined_customers and quality.quarantined_orders with the
    reasons. The four tables switch in one commit.
    """
    check_schema(customers, RAW_CUSTOMERS, "raw_customers")
    check_schema(orders, RAW_ORDERS, "raw_orders")

    def settle(faults: DataFrame, valid: tuple[str, str], invalid: tuple[str, str], columns: list[str]):
        rows = validity.without_copies(faults).withColumn("quarantined", F.size("reasons") > 0)
        targets = {False: (*valid, columns), True: (*invalid, [*columns, "reasons"])}
        return wh.stage_split(rows, "quarantined", targets)

    people = settle(validity.customer_faults(customers), RAW_CUSTOMERS_TABLE, QUARANTINED_CUSTOMERS, customers.columns)
    faults = validity.order_faults(orders, people[False][1])
    placed = settle(faults, RAW_ORDERS_TABLE, QUARANTINED_ORDERS, orders.columns)
    wh.commit([ref for part in (people, placed) for ref, _ in part.values()], note="load valid rows")


def refresh_from_valid_rows(wh: Warehouse, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the whole warehouse from valid customers and orders only; returns the customer report.

    Every declared check then passes and both reports have equal totals. A failing check would be
    a fault of this job and ends it.
    """
    load_valid_rows(wh, customers, orders)
    report = build_marts(wh)[RPT_CUSTOMER_REVENUE]
    run_warehouse_checks(wh, DECLARED_CHECKS, raise_on_failure=True)
    return report


def update_from_deliveries(
    wh: Warehouse, raw_customers: DataFrame, raw_orders: DataFrame, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Bring the whole warehouse up to date from later customer and order deliveries.

    The dimension holds each customer's current version, the fact the latest record of every
    delivered order. Deliveries without an order_id are set aside. Applying the same deliveries
    again, in any order, changes nothing; withdrawn ones stay out. The declared checks run last; their summary is stored
    and doesn't stop the job. Returns the customer report.
    """
    load_raw_tables(wh, raw_customers, raw_orders)
    orders = _not_withdrawn(wh, orders)
    stored = wh.write_table(history.customer_history(raw_customers, customers), *CUSTOMER_HISTORY, note="deliveries")
    typed = staging.stg_orders(orders, keep=["extracted_at"])
    base = marts.fct_orders(staging.stg_orders(raw_orders))
    tables = wh.write_tables(
        {
            DIM_CUSTOMERS: stored.where("is_current").select(*marts.DIM_CUSTOMER_COLUMNS),
            FCT_ORDERS: without_keys(base, orders).unionByName(history.latest_deliveries(typed)),
            DELIVERIES_WITHOUT_KEY: orders.where("order_id IS NULL"),
        },
        note="deliveries",
    )
    report = marts.rpt_customer_revenue(tables[DIM_CUSTOMERS], tables[FCT_ORDERS])
    daily = marts.rpt_daily_revenue(tables[FCT_ORDERS])
    reports = wh.write_tables({RPT_CUSTOMER_REVENUE: report, RPT_DAILY_REVENUE: daily}, note="deliveries")
    wh.write_table(run_warehouse_checks(wh), *CHECK_RESULTS, note="deliveries")
    return reports[RPT_CUSTOMER_REVENUE]


def _not_withdrawn(wh: Warehouse, orders: DataFrame) -> DataFrame:
    if not wh.exists(*WITHDRAWN_DELIVERIES):
        return orders
    return orders.join(F.broadcast(wh.read(*WITHDRAWN_DELIVERIES)), "batch_id", "left_anti").select(orders.columns)


def _with_keys(orders: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of the orders that a batch holds; only rows that may be such are shuffled."""
    possible, _ = split_by_possible_key(orders, "order_id", batch)
    return possible.join(batch.select("order_id"), "order_id", "left_semi").select(orders.columns)


def withdraw_delivery(wh: Warehouse, orders: DataFrame, batch_id: int) -> DataFrame:
    """Take a faulty order delivery out of an updated warehouse, as if it had never come.

    orders: all order deliveries. Only orders that the batch held change: they get the latest
    record of the other deliveries, else their rows of the first extract back. The batch is noted
    as withdrawn, so that `update_from_deliveries` passes over it too. Dimension and history stay.
    Returns the fact.
    """
    faulty = computed_once(orders.where(F.col("batch_id") == batch_id).select("batch_id", "order_id"))
    if faulty.isEmpty():
        return wh.read(*FCT_ORDERS)
    withdrawn = faulty.select("batch_id").limit(1)
    if wh.exists(*WITHDRAWN_DELIVERIES):
        withdrawn = wh.read(*WITHDRAWN_DELIVERIES).unionByName(withdrawn).distinct()
    note = f"withdraw {batch_id}"
    noted, withdrawn = wh.stage(withdrawn, *WITHDRAWN_DELIVERIES)
    others = orders.join(F.broadcast(withdrawn), "batch_id", "left_anti").select(orders.columns)
    touched = _with_keys(others, faulty)
    latest = history.latest_deliveries(staging.stg_orders(touched, keep=["extracted_at"]))
    first = _with_keys(marts.fct_orders(staging.stg_orders(wh.read(*RAW_ORDERS_TABLE))), faulty)
    restored = first.join(touched.select("order_id"), "order_id", "left_anti").unionByName(latest)
    fct_ref, fct = wh.stage(without_keys(wh.read(*FCT_ORDERS), faulty).unionByName(restored), *FCT_ORDERS)
    reports = {
        DELIVERIES_WITHOUT_KEY: others.where("order_id IS NULL"),
        RPT_CUSTOMER_REVENUE: marts.rpt_customer_revenue(wh.read(*DIM_CUSTOMERS), fct),
        RPT_DAILY_REVENUE: marts.rpt_daily_revenue(fct),
    }
    wh.commit([noted, fct_ref, *(wh.stage(df, *table)[0] for table, df in reports.items())], note=note)
    wh.write_table(run_warehouse_checks(wh), *CHECK_RESULTS, note=note)
    return fct


def inspect_stored_warehouse(spark: SparkSession, root: str, n_rows: int = 5) -> dict[str, DataFrame]:
    """What a stored warehouse holds, without extracts and without changing anything.

    tables: every stored table with its row count. dim_customers and fct_orders: any few rows.
    top_customers: the ten with the highest revenue. A part that can't be read gives its error
    instead, and the others follow.
    """
    wh = Warehouse(spark, root)
    parts = {
        "tables": lambda: table_row_counts({f"{ns}.{t}": wh.read(ns, t) for ns, t in sorted(wh.refresh())}),
        "dim_customers": lambda: preview(wh.read(*DIM_CUSTOMERS), n_rows),
        "fct_orders": lambda: preview(wh.read(*FCT_ORDERS), n_rows),
        "top_customers": lambda: top_customers(wh.read(*RPT_CUSTOMER_REVENUE), 10),
    }
    found = {}
    for name, part in parts.items():
        try:
            rows = part()
            found[name] = spark.createDataFrame(rows.collect(), rows.schema)  # a few rows each
        except Exception as e:  # whatever is wrong with one table must not hide the others
            found[name] = spark.createDataFrame([(name, str(e))], "part string, error string")
    return found


def rebuild_daily_revenue(wh: Warehouse) -> DataFrame:
    """Rebuild only the daily revenue report, from the stored fact."""
    return wh.write_table(marts.rpt_daily_revenue(wh.read(*FCT_ORDERS)), *RPT_DAILY_REVENUE, note="rebuild")


def check_stored_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Run all checks on a warehouse as it is stored; no extract is read, no table changed."""
    wh = Warehouse(spark, root)
    publish_staging_views(wh)
    return run_extended_checks(wh)


def incremental_fct_orders(wh: Warehouse, extract: DataFrame, lookback_days: int = 0) -> DataFrame:
    """Update the stored fact from a typed order extract with the date-based rule.

    The new version is written in full and only then becomes current: a run stopped before
    that leaves the previous version, and a rerun with the same extract takes nothing new
    because every taken row is now on or before the mark.
    """
    fact = wh.read(*FCT_ORDERS) if wh.exists(*FCT_ORDERS) else None
    updated = apply_incremental(fact, extract, lookback_days)
    return wh.write_table(updated, *FCT_ORDERS, note="incremental")


def refresh_warehouse_incremental(
    wh: Warehouse,
    customers: DataFrame,
    orders: DataFrame,
    extract: DataFrame,
    *,
    raise_on_failure: bool = True,
) -> DataFrame:
    """As refresh_warehouse, with the fact then updated incrementally from `extract`."""
    load_raw_tables(wh, customers, orders)
    build_marts(wh)
    incremental_fct_orders(wh, extract)
    rebuild_reports(wh)
    return run_warehouse_checks(wh, DECLARED_CHECKS, raise_on_failure=raise_on_failure)


def build_customer_revenue_with_ancestors(wh: Warehouse) -> DataFrame:
    """Rebuild rpt_customer_revenue and its ancestors only; rpt_daily_revenue is untouched."""
    out = build_marts(wh, include_daily=False)
    return out[RPT_CUSTOMER_REVENUE]


# ------------------------------------------------------------------ replay


def _replay_progress(wh: Warehouse) -> int | None:
    """Last batch applied by the current replay of the fact, or None if none yet.

    Progress is read from the commit notes of fct_orders after its latest non-replay commit,
    so a restarted replay continues at the first batch it has not committed.
    """
    history = wh.history(*FCT_ORDERS).select("version", "note").collect()
    last = None
    for row in history:
        note = row["note"] or ""
        if note.startswith(REPLAY_NOTE):
            last = int(note[len(REPLAY_NOTE):])
        else:
            last = None
    return last


def _split_fact(
    wh: Warehouse, fact: DataFrame, typed: DataFrame, marks: list[tuple], batch_column: str
) -> tuple[DataFrame, TableRef]:
    """Store the fact's rows of orders that a batch after its mark replaces, and apart all others."""
    schema = T.StructType([typed.schema[batch_column], T.StructField("mark", T.DateType())])
    due = F.broadcast(wh.spark.createDataFrame(marks, schema))  # a row per batch
    taken = typed.join(due, batch_column).where(taken_condition(F.col("mark")))
    replaced = held_keys(fact, taken.select("order_id").distinct(), "order_id")
    split = wh.stage_split(
        with_rare_key_flag(fact, "order_id", replaced, "replaced"),
        "replaced",
        {flag: (*FCT_ORDERS, fact.columns) for flag in (False, True)},
    )
    return split[True][1], split[False][0]


def replay_deliveries(wh: Warehouse, deliveries: DataFrame, batch_column: str = "batch_id") -> DataFrame:
    """Apply delivery batches to the stored fact in ascending batch order.

    Each batch is judged against the mark of the fact as it stands before that batch, so the
    mark moves between batches. A complete fact version is committed after every batch with
    the batch number in its commit note; a restart resumes at the first batch not committed.
    Rows that no pending batch replaces are written once and shared by all these versions.
    The list of batch numbers is the only thing collected (one value per batch).
    """
    done = _replay_progress(wh)
    pending = deliveries if done is None else deliveries.where(F.col(batch_column) > done)
    # One small job gives every pending batch and its latest order date; the list is bounded
    # by the number of delivery batches, not by the rows in them.
    per_batch = (
        pending.groupBy(batch_column)
        .agg(F.max(iso_date("order_date")).alias("latest"))
        .orderBy(batch_column)
        .collect()
    )
    # The mark before a batch is the latest date of the fact after the previous batch: the
    # starting mark, raised by each earlier batch's latest date (a taken row is always later
    # than the mark, and a row it replaces is never later).
    fact = wh.read(*FCT_ORDERS)
    mark = fact.agg(F.max("order_date")).first()[0]
    marks = []
    for row in per_batch:
        marks.append((row[batch_column], mark))
        if row["latest"] is not None and (mark is None or row["latest"] > mark):
            mark = row["latest"]
    if marks:
        typed = staging.stg_orders(deliveries, keep=[batch_column])
        changing, settled = _split_fact(wh, fact, typed, marks, batch_column)
    for b, mark in marks:
        taken = typed.where((F.col(batch_column) == b) & taken_condition(F.lit(mark).cast("date")))
        ref, changing = wh.stage(replace_by_key(changing, taken), *FCT_ORDERS)
        wh.commit([replace(ref, shared=settled.path)], note=f"{REPLAY_NOTE}{b}", register=False)
    wh.register_current(*FCT_ORDERS)
    return wh.read(*FCT_ORDERS)


# ------------------------------------------------------------------ reopen


def reopen_warehouse(spark: SparkSession, root: str) -> tuple[Warehouse, DataFrame]:
    """Open a stored warehouse in a (new) session.

    Registers the newest committed version of every table in the catalog, recreates the
    staging views over the stored raw tables and lists every table and view with its kind and
    row count. Versions never committed are ignored.
    """
    wh = Warehouse(spark, root)
    wh.register_all()
    publish_staging_views(wh)
    frames = warehouse_frames(wh)
    order = ["raw_customers", "raw_orders", "stg_customers", "stg_orders"] + [
        t for _, t in WAREHOUSE_TABLES[2:]
    ]
    parts = [
        frames[name]
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .select(
            F.lit(name).alias("table_name"),
            F.lit("view" if name in STAGING_VIEWS else "table").alias("kind"),
            "n_rows",
        )
        for name in order
        if name in frames
    ]
    listing = parts[0]
    for p in parts[1:]:
        listing = listing.unionByName(p)
    return wh, listing


__all__ = [
    "ChecksFailed",
    "build_customer_revenue_with_ancestors",
    "build_marts",
    "incremental_fct_orders",
    "load_raw_extracts",
    "load_raw_tables",
    "publish_staging_views",
    "quarantine_orders",
    "rebuild_reports",
    "refresh_from_folder",
    "refresh_warehouse",
    "refresh_warehouse_incremental",
    "reopen_warehouse",
    "replay_deliveries",
    "run_extended_checks",
    "run_warehouse_checks",
    "warehouse_frames",
]


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the raw extracts, built on the model CTEs of the marts module.

LOAD_RAW_TABLES_SQL = """
SELECT 'raw_customers' AS table_name, count(*) AS n_rows FROM raw_customers
UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders"""

_COUNTS = [
    ("raw_customers", "table"), ("raw_orders", "table"), ("stg_customers", "view"),
    ("stg_orders", "view"), ("dim_customers", "table"), ("fct_orders", "table"),
    ("rpt_customer_revenue", "table"), ("rpt_daily_revenue", "table"),
]

TABLE_ROW_COUNTS_SQL = MODELS_SQL + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}" for name, _ in _COUNTS
)

REOPEN_WAREHOUSE_SQL = MODELS_SQL + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{kind}' AS kind, count(*) AS n_rows FROM {name}"
    for name, kind in _COUNTS
)

# The declared checks after the fact was updated incrementally from order_deliveries.
REFRESH_WAREHOUSE_INCREMENTAL_SQL = checks_sql(
    DECLARED_CHECK_ROWS,
    INCREMENTAL_CTES.replace("fct_orders AS (", "fct_base AS (")
    .replace("FROM fct_orders", "FROM fct_base")
    + """, fct_orders AS (
  SELECT * FROM fct_base t
  WHERE t.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM taken b WHERE b.order_id = t.order_id)
  UNION ALL SELECT * FROM taken)
""",
)
