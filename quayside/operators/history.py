"""History of the customer dimension, and reports that look back into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.numeric import cents
from quayside.operators.marts import DIM_CUSTOMER_COLUMNS, FCT_ORDER_COLUMNS, revenue_orders
from quayside.operators.staging import stg_customers

STATE = [c for c in DIM_CUSTOMER_COLUMNS if c != "customer_id"]
DAY = 86_400_000_000  # microseconds


def customer_history(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per version of a customer, with the times from and to which it was valid.

    A version lasts while successive records say the same once they are cleaned. The first
    extract came before all deliveries, so its versions have no valid_from; current ones have
    no valid_to. Of several states at one time the greatest counts, NULL before any value, so
    neither row order nor repeated records matter. Records without a customer_id are left out.
    """
    first = stg_customers(raw).withColumn("at", F.lit(None).cast("timestamp"))
    later = stg_customers(deliveries, keep=["extracted_at"]).withColumnRenamed("extracted_at", "at")
    states = (
        first.unionByName(later)
        .where("customer_id IS NOT NULL")
        .repartition("customer_id")  # one shuffle for the states and for their order in time
        .groupBy("customer_id", "at")
        .agg(F.max(F.struct(*STATE)).alias("state"))
    )
    by_time = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("at"))
    versions = states.withColumn("before", F.lag("state").over(by_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return versions.select(
        "customer_id",
        "state.*",
        F.col("at").alias("valid_from"),
        F.lead("at").over(by_time).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def latest_deliveries(typed: DataFrame) -> DataFrame:
    """The latest typed record of every delivered order_id; ties go to the greatest record."""
    order = F.struct("extracted_at", *[c for c in FCT_ORDER_COLUMNS if c != "order_id"])
    latest = typed.where("order_id IS NOT NULL").groupBy("order_id").agg(F.max(order).alias("r"))
    return latest.select("order_id", "r.*").select(*FCT_ORDER_COLUMNS)


def revenue_by_country_at_order(fct: DataFrame, history: DataFrame) -> DataFrame:
    """Revenue orders and revenue per country that the customer had on the order's day.

    A version counts from the UTC day of its valid_from. Orders without a known version count
    under NULL. Orders are summed per customer and day before they meet the history.
    """
    amount = cents("amount")
    days = revenue_orders(fct).groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount).alias("cents"), F.sum(F.col("amount") - amount / 100.0).alias("rest")
    )
    day = F.floor(F.unix_micros("valid_from") / F.lit(DAY))
    known = history.select(F.col("customer_id").alias("id"), "country", "valid_from", day.alias("day"))
    valid = (F.col("customer_id") == F.col("id")) & (F.col("day").isNull() | (F.col("day") <= F.unix_date("order_date")))
    valid &= F.col("order_date").isNotNull()
    placed = days.join(known, valid, "left").groupBy("customer_id", "order_date").agg(
        F.max(F.struct("valid_from", "country"))["country"].alias("country"),
        *[F.any_value(c).alias(c) for c in ("n", "cents", "rest")],
    )
    total = F.sum("cents") / 100.0 + F.sum("rest")
    return placed.groupBy("country").agg(F.sum("n").alias("nb_orders"), total.alias("total_revenue"))


def late_arrivals(arrivals: DataFrame) -> DataFrame:
    """Per delivery batch: its records, those received after records of a later batch, and how
    many batches behind the latest was.

    Only the first arrival of each batch matters to the others, so the log is never sorted.
    """
    first = arrivals.groupBy("batch_id").agg(F.min("arrival_no").alias("first"))
    firsts = first.agg(F.collect_list(F.struct("batch_id", "first")).alias("firsts"))  # a row per batch
    seen = F.filter("firsts", lambda b: (b["first"] < F.col("arrival_no")) & (b["batch_id"] > F.col("batch_id")))
    behind = F.coalesce(F.array_max(F.transform(seen, lambda b: b["batch_id"])) - F.col("batch_id"), F.lit(0))
    rows = arrivals.join(F.broadcast(firsts)).select("batch_id", behind.alias("behind"))
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("behind") > 0).alias("n_late"),
        F.max("behind").alias("max_batches_behind"),
    )
