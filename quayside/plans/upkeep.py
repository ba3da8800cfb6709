"""Keeping the fact and both revenue reports current from one order delivery after another.

The fact lies in buckets by order_id, so that a delivery is merged without shuffling it. The
reports follow from totals per customer and day, which take in what the merge has changed. A day's
work thus depends on the day's delivery, but for reading and writing the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.numeric import zero_if_null
from quayside.operators import staging
from quayside.operators.history import latest_deliveries
from quayside.operators.skew import attach_by_key
from quayside.operators.totals import revenue_totals, total_revenue, updated_totals
from quayside.plans.jobs import DIM_CUSTOMERS, FCT_ORDERS, RPT_CUSTOMER_REVENUE, RPT_DAILY_REVENUE
from quayside.plans.warehouse import ANALYTICS, TableRef, Warehouse

CUSTOMER_TOTALS = (ANALYTICS, "customer_totals")
DAY_TOTALS = (ANALYTICS, "day_totals")
ADDED_ORDERS = (ANALYTICS, "added_orders")  # rows that the latest delivery put into the fact
REMOVED_ORDERS = (ANALYTICS, "removed_orders")  # and those that it took out
APPLIED = "delivery "


def start_upkeep(wh: Warehouse, dim: DataFrame, fct: DataFrame, buckets: int | None = None) -> None:
    """Store the dimension, the fact in buckets, the totals and both reports.

    buckets: number of files of the fact at least, by default the number of shuffle partitions.
    """
    buckets = buckets or int(wh.spark.conf.get("spark.sql.shuffle.partitions"))
    dim_ref, dim = wh.stage(dim, *DIM_CUSTOMERS)
    fct_ref, fct = wh.stage_bucketed(fct, *FCT_ORDERS, "order_id", buckets)
    totals = {CUSTOMER_TOTALS: revenue_totals(fct, "customer_id"), DAY_TOTALS: revenue_totals(fct, "order_date")}
    wh.commit([dim_ref, fct_ref, *_stage_reports(wh, dim, totals)], note="upkeep starts")


def apply_delivery(wh: Warehouse, deliveries: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Merge one order delivery into the fact, update both reports and return the customer report.

    The latest record of every delivered order_id replaces the fact's rows of that order; records
    without an order_id are left out. With a batch_id, a delivery already applied is not applied
    again, so that a stopped run can be repeated. Rows added and removed are stored, as the merge and
    both totals need them. All tables switch in one commit.
    """
    note = f"{APPLIED}{batch_id}"
    if batch_id is not None and _was_applied(wh, note):
        return wh.read(*RPT_CUSTOMER_REVENUE)
    latest = latest_deliveries(staging.stg_orders(deliveries, keep=["extracted_at"]))
    added_ref, added = wh.stage(latest, *ADDED_ORDERS)
    fact, buckets = wh.read_bucketed(*FCT_ORDERS), wh.current(*FCT_ORDERS).buckets
    keys = added.select("order_id")
    replaced = fact.where("order_id IS NOT NULL").join(keys, "order_id", "left_semi").select(fact.columns)
    removed_ref, removed = wh.stage(replaced, *REMOVED_ORDERS)
    fct_ref, merged = wh.stage_bucketed(merge_bucketed(fact, added, buckets), *FCT_ORDERS, "order_id", buckets)
    totals = {
        table: updated_totals(wh.read(*table), removed, added, merged, key)
        for table, key in ((CUSTOMER_TOTALS, "customer_id"), (DAY_TOTALS, "order_date"))
    }
    wh.commit([added_ref, removed_ref, fct_ref, *_stage_reports(wh, wh.read(*DIM_CUSTOMERS), totals)], note=note)
    return wh.read(*RPT_CUSTOMER_REVENUE)


def merge_bucketed(fact: DataFrame, added: DataFrame, buckets: int) -> DataFrame:
    """The fact with all rows of the added keys replaced.

    Rows without an order_id are read apart from the join, in pieces of any size: by their hash
    they would all belong to one bucket.
    """
    kept = fact.where("order_id IS NOT NULL").join(added.select("order_id"), "order_id", "left_anti")
    return fact.where("order_id IS NULL").unionByName(kept).unionByName(added.repartition(buckets, "order_id"))


def _was_applied(wh: Warehouse, note: str) -> bool:
    """Whether the fact has a version with this note since upkeep started."""
    history = wh.history(*FCT_ORDERS)
    start = history.where("note = 'upkeep starts'").select(F.max("version")).scalar()
    return not history.where((F.col("note") == note) & (F.col("version") > start)).isEmpty()


def _stage_reports(wh: Warehouse, dim: DataFrame, totals: dict[tuple[str, str], DataFrame]) -> list[TableRef]:
    refs, stored = [], {}
    for table, rows in totals.items():
        ref, stored[table] = wh.stage(rows, *table)
        refs.append(ref)
    customers = stored[CUSTOMER_TOTALS].where("customer_id IS NOT NULL").withColumn("total_revenue", total_revenue())
    customers = customers.select("customer_id", "nb_orders", "total_revenue", "first_order_date", "last_order_date")
    report = attach_by_key(dim.select("customer_id", "full_name", "country"), "customer_id", customers)
    report = report.withColumns({c: zero_if_null(c) for c in ("nb_orders", "total_revenue")})
    daily = stored[DAY_TOTALS].select("order_date", "nb_orders", total_revenue().alias("total_revenue"))
    return refs + [wh.stage(report, *RPT_CUSTOMER_REVENUE)[0], wh.stage(daily, *RPT_DAILY_REVENUE)[0]]
