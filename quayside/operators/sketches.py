"""Approximate per-day statistics of revenue orders and heavy customers.

All three are ordinary Spark aggregates with mergeable partial states, so every task
summarises its own rows and only the summaries are shuffled: a HyperLogLog++ register
array per (task, day) for distinct customers, a quantile summary per (task, day) for
amounts, and a count per (task, customer) for shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.marts import MODELS_SQL, revenue_orders

# Relative standard deviation of the distinct-count sketch. 0.015 gives 2^13 registers
# (about 1.15 % standard error), so a 5 % error on a day is over four standard errors away.
DISTINCT_RSD = 0.015

# Quantile summary accuracy: the rank error is at most n / 1000, ten times tighter than a
# one-percent rank tolerance.
QUANTILE_ACCURACY = 1000


def approx_distinct_customers_by_day(fct: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL customer keys per non-NULL order_date of revenue orders."""
    return (
        revenue_orders(fct)
        .where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("n_customers_approx"))
    )


def approx_amount_quantiles_by_day(
    fct: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimated median, 90th and 99th percentile of revenue amounts per day.

    percentile_approx returns amounts that occur in the data, with a rank error bounded by
    n / accuracy.
    """
    q = F.percentile_approx("amount", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (
        revenue_orders(fct)
        .where(F.col("order_date").isNotNull() & F.col("amount").isNotNull())
        .groupBy("order_date")
        .agg(q.alias("q"))
        .select("order_date", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
    )


def frequent_customers(fct: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least min_share of the revenue orders with a known customer.

    Counts are exact: per-key partial counts are merged in the shuffle, and the total is a
    scalar subquery over the same aggregate. The result is bounded by 1 / min_share rows.
    """
    counts = (
        revenue_orders(fct)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(min_share) * total).select(
        "customer_id", (F.col("n") / total).alias("share_approx")
    )


# ---------------------------------------------------------------- reference SQL
# The heavy-customer shares are exact, so they have a DuckDB statement over the extracts.

FREQUENT_CUSTOMERS_SQL = MODELS_SQL + """, counts AS (
  SELECT customer_id, count(*) AS n FROM revenue_orders
  WHERE customer_id IS NOT NULL GROUP BY customer_id),
total AS (SELECT sum(n) AS t FROM counts)
SELECT customer_id, CAST(n AS DOUBLE) / t AS share_approx FROM counts, total
WHERE n >= 0.01 * t"""
