"""Revenue totals per customer or day that are kept current from changed orders only.

Totals keep what a report needs to be brought up to date: counts and sums take new orders in and
old ones out exactly. Two things can't be taken out: the first or last date once its order has
gone, and parts of amounts below a cent, whose sum depends on the order of addition. Keys with
one of these are summed again from the fact; such keys are among the changed ones, so the fact is
scanned once, and only their rows are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.numeric import cents
from quayside.operators.marts import revenue_orders

SUMS = ["nb_orders", "nb_amounts", "cents", "rest"]
DATES = ["first_order_date", "last_order_date"]


def revenue_totals(orders: DataFrame, key: str) -> DataFrame:
    """Per value of key, NULL being one: revenue orders, their amounts and their span of dates."""
    whole = cents("amount")
    return revenue_orders(orders).groupBy(key).agg(
        F.count(F.lit(1)).alias("nb_orders"),
        F.count("amount").alias("nb_amounts"),
        F.coalesce(F.sum(whole), F.lit(0)).alias("cents"),
        F.coalesce(F.sum(F.col("amount") - whole / 100.0), F.lit(0.0)).alias("rest"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def updated_totals(totals: DataFrame, removed: DataFrame, added: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    """The totals after orders were removed from the fact and others added to it.

    fact: the orders as they are afterwards. The result equals revenue_totals(fact, key).
    """
    old, new = revenue_totals(removed, key), revenue_totals(added, key)
    signs = old.select(key, *[(-F.col(c)).alias(c) for c in SUMS], *[F.col(c).alias(f"old_{c}") for c in DATES])
    signs = signs.unionByName(new, allowMissingColumns=True)
    change = signs.groupBy(F.col(key).alias("__key")).agg(
        *[F.sum(c).alias(f"add_{c}") for c in SUMS],
        F.max(F.abs("rest") > 0).alias("fine"),
        F.min("first_order_date").alias("new_first"),
        F.max("last_order_date").alias("new_last"),
        F.min("old_first_order_date").alias("old_first"),
        F.max("old_last_order_date").alias("old_last"),
        F.lit(True).alias("changed"),
    )
    merged = totals.join(change, F.col(key).eqNullSafe(F.col("__key")), "full_outer")
    # An order that left held the first or last date. For days as keys both dates are the key.
    open_end = (F.col("old_first") <= F.col("first_order_date")) | (F.col("old_last") >= F.col("last_order_date"))
    if key == "order_date":
        open_end = F.lit(False)
    again = F.coalesce(open_end, F.lit(False)) | F.coalesce("fine", F.lit(False)) | (F.coalesce("rest", F.lit(0.0)) != 0)
    merged = merged.withColumn("again", F.coalesce("changed", F.lit(False)) & again)
    counted = merged.where("NOT again").select(
        F.when(F.col("changed"), F.col("__key")).otherwise(F.col(key)).alias(key),
        *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"add_{c}", F.lit(0))).alias(c) for c in SUMS],
        F.least("first_order_date", "new_first").alias("first_order_date"),
        F.greatest("last_order_date", "new_last").alias("last_order_date"),
    )
    stale = merged.where("again").select(F.col("__key"))
    summed = revenue_totals(fact.join(stale, F.col(key).eqNullSafe(F.col("__key")), "left_semi"), key)
    return counted.where("nb_orders > 0").unionByName(summed)


def total_revenue():
    """Revenue of totals as the reports give it: NULL where no order has an amount."""
    return F.when(F.col("nb_amounts") > 0, F.col("cents") / 100.0 + F.col("rest"))
