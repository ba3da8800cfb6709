"""Reports and inspections built on the marts.

Top-k reports use a global sort with a limit, which Spark plans as TakeOrderedAndProject:
each task keeps its own k best rows and only those reach the final merge, so no full sort
of the report happens. Roll-ups aggregate the already aggregated reports.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.numeric import cents, exact_sum
from quayside.operators.marts import MODELS_SQL, customer_order_totals, revenue_orders
from quayside.operators.skew import key_counts, with_key_match
from quayside.operators.staging import EU_COUNTRIES, EU_COUNTRIES_SQL, is_eu


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """n rows of a table: any n rows, or the first n by `order_by` (NULLs last) when given.

    Without an order Spark stops reading as soon as it has n rows; with one it keeps the n
    best rows per task (TakeOrderedAndProject) instead of sorting the table.
    """
    if order_by:
        return df.orderBy(*[F.asc_nulls_last(c) for c in order_by]).limit(n)
    return df.limit(n)


def top_customers(report: DataFrame, n: int = 10) -> DataFrame:
    """The n report rows with the highest total_revenue, highest first.

    Ties are broken by key, name and country so the answer is reproducible.
    """
    return report.orderBy(
        F.desc_nulls_last("total_revenue"),
        F.asc_nulls_last("customer_id"),
        F.asc_nulls_last("full_name"),
        F.asc_nulls_last("country"),
    ).limit(n)


def latest_revenue_days(daily: DataFrame, n: int = 10) -> DataFrame:
    """The n most recent days of the daily report; the NULL-date row sorts last."""
    return daily.orderBy(F.desc_nulls_last("order_date")).limit(n)


def revenue_by_country(report: DataFrame) -> DataFrame:
    """Customer report rolled up to the stored country (NULL is one group)."""
    return report.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("nb_orders").cast("bigint").alias("nb_orders"),
        exact_sum("total_revenue").alias("total_revenue"),
    )


def eu_revenue_share(report: DataFrame, countries=EU_COUNTRIES) -> DataFrame:
    """Revenue split by is_eu (true, false, NULL) with each group's share of the total.

    The grand total is a scalar subquery over the three group rows.
    """
    groups = report.withColumn("is_eu", is_eu("country", countries)).groupBy("is_eu").agg(
        F.count(F.lit(1)).alias("n_customers"),
        exact_sum("total_revenue").alias("total_revenue"),
    )
    grand = groups.select(exact_sum("total_revenue")).scalar()
    return groups.select(
        "is_eu",
        "n_customers",
        "total_revenue",
        F.when(grand != 0, F.col("total_revenue") / grand).alias("share"),
    )


def monthly_revenue(daily: DataFrame) -> DataFrame:
    """Daily report rolled up to calendar months (first day of the month); NULL is a month."""
    return daily.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.sum("nb_orders").cast("bigint").alias("nb_orders"),
        exact_sum("total_revenue").alias("total_revenue"),
    )


def status_summary(fct: DataFrame, revenue_statuses=("paid", "shipped")) -> DataFrame:
    """Orders and amount per stored status, with whether that status counts as revenue."""
    return fct.groupBy("status").agg(
        F.count(F.lit(1)).alias("nb_orders"),
        exact_sum("amount").alias("total_amount"),
    ).withColumn(
        "counts_as_revenue", F.coalesce(F.col("status").isin(*revenue_statuses), F.lit(False))
    )


def customers_without_revenue(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Dimension rows with no paid or shipped order (nb_orders = 0 in the customer report).

    Repeated dimension rows are each listed and a NULL key, which matches no order, is listed
    too. Only the distinct keys of revenue orders are matched against the dimension.
    """
    keys = revenue_orders(fct).select("customer_id").where(F.col("customer_id").isNotNull())
    flagged = with_key_match(dim, "customer_id", keys, "__has_revenue")
    return flagged.where(~F.coalesce(F.col("__has_revenue"), F.lit(False))).select(
        "customer_id", "full_name", "country", "signup_date"
    )


def daily_revenue_by_country(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Revenue per (order_date, country) over orders whose customer is in the dimension.

    An order counts once per dimension row of its customer, as in the customer report. No
    order is paired with dimension rows one by one: orders are reduced to one row per
    (customer, day) with their count and cents, the dimension to one row per (customer,
    country) with its number of copies k, and the join of the two reduced tables weights
    each (customer, day) total by k. Both sides hold at most one row per key pair, so the
    join has no hot key and its output never exceeds customers x days x countries.
    """
    revenue = revenue_orders(fct).where(F.col("customer_id").isNotNull())
    per_customer_day = revenue.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("nb_orders"),
        F.sum(cents("amount")).alias("cents"),
        F.sum(F.col("amount") - cents("amount") / F.lit(100.0)).alias("remainder"),
    )
    copies = (
        dim.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    pairs = per_customer_day.join(copies, "customer_id", "inner")
    total = F.sum(F.col("cents") * F.col("k")) / F.lit(100.0) + F.sum(F.col("remainder") * F.col("k"))
    return pairs.groupBy("order_date", "country").agg(
        F.sum(F.col("nb_orders") * F.col("k")).cast("bigint").alias("nb_orders"),
        total.cast("double").alias("total_revenue"),
    )


def signup_cohort_revenue(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Revenue per (signup month, order month) over orders of dimension customers.

    n_customers counts dimension rows with at least one revenue order in that month. As in
    the daily country report, orders are reduced to one row per (customer, month) and the
    dimension to one row per (customer, signup month) with its copies k before they meet.
    """
    revenue = revenue_orders(fct).where(F.col("customer_id").isNotNull())
    per_customer_month = revenue.groupBy(
        "customer_id", F.trunc("order_date", "month").alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("nb_orders"),
        F.sum(cents("amount")).alias("cents"),
        F.sum(F.col("amount") - cents("amount") / F.lit(100.0)).alias("remainder"),
    )
    cohorts = (
        dim.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.trunc("signup_date", "month").alias("signup_month"))
        .agg(F.count(F.lit(1)).alias("k"))
    )
    pairs = per_customer_month.join(cohorts, "customer_id", "inner")
    total = F.sum(F.col("cents") * F.col("k")) / F.lit(100.0) + F.sum(F.col("remainder") * F.col("k"))
    return pairs.groupBy("signup_month", "order_month").agg(
        F.sum("k").cast("bigint").alias("n_customers"),
        F.sum(F.col("nb_orders") * F.col("k")).cast("bigint").alias("nb_orders"),
        total.cast("double").alias("total_revenue"),
    )


def revenue_reconciliation(dim: DataFrame, fct: DataFrame, report: DataFrame, daily: DataFrame) -> DataFrame:
    """Explain the gap between the customer and the daily revenue totals.

    customer_total = daily_total - unmatched_total + duplicated_total, where unmatched orders
    have a NULL or unknown customer and duplicated revenue comes from dimension keys that
    occur k > 1 times (each extra row repeats the customer's revenue).
    """
    totals = customer_order_totals(revenue_orders(fct))
    dim_keys = key_counts(dim, "customer_id", "k")
    # totals holds one row per customer key, so this join cannot be skewed.
    matched = totals.join(dim_keys, "customer_id", "left")
    unmatched = matched.where(F.col("k").isNull()).agg(
        exact_sum("total_revenue").alias("unmatched_total")
    )
    duplicated = (
        matched.where(F.col("k") > 1)
        .agg(
            F.sum(
                (F.col("k") - 1).cast("decimal(20,0)")
                * F.col("total_revenue").cast("decimal(28,6)")
            ).alias("duplicated_total")
        )
    )
    parts = [
        daily.agg(exact_sum("total_revenue").alias("v")).select(F.lit("daily_total").alias("k"), "v"),
        report.agg(exact_sum("total_revenue").alias("v")).select(F.lit("customer_total").alias("k"), "v"),
        unmatched.select(F.lit("unmatched_total").alias("k"), F.col("unmatched_total").alias("v")),
        duplicated.select(
            F.lit("duplicated_total").alias("k"), F.col("duplicated_total").cast("double").alias("v")
        ),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    names = ["daily_total", "customer_total", "unmatched_total", "duplicated_total"]
    return stacked.agg(
        *[F.coalesce(F.max(F.when(F.col("k") == n, F.col("v"))), F.lit(0.0)).alias(n) for n in names]
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (table_name, n_rows) row per named table, computed in a single Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint").alias("n_rows")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw extracts, built on the model CTEs of the marts module.

TOP_CUSTOMERS_SQL = MODELS_SQL + """SELECT * FROM rpt_customer_revenue
ORDER BY total_revenue DESC NULLS LAST, customer_id ASC NULLS LAST,
         full_name ASC NULLS LAST, country ASC NULLS LAST
LIMIT 10"""

LATEST_REVENUE_DAYS_SQL = MODELS_SQL + """SELECT * FROM rpt_daily_revenue
ORDER BY order_date DESC NULLS LAST LIMIT 10"""

REVENUE_BY_COUNTRY_SQL = MODELS_SQL + """SELECT country, count(*) AS n_customers,
       CAST(sum(nb_orders) AS BIGINT) AS nb_orders,
       CAST(SUM(CAST(total_revenue AS DECIMAL(28,6))) AS DOUBLE) AS total_revenue
FROM rpt_customer_revenue GROUP BY country"""

EU_REVENUE_SHARE_SQL = MODELS_SQL + f""", eu_groups AS (
  SELECT country IN {EU_COUNTRIES_SQL} AS is_eu, count(*) AS n_customers,
         CAST(SUM(CAST(total_revenue AS DECIMAL(28,6))) AS DOUBLE) AS total_revenue
  FROM rpt_customer_revenue GROUP BY 1),
grand AS (SELECT CAST(SUM(CAST(total_revenue AS DECIMAL(28,6))) AS DOUBLE) AS g FROM eu_groups)
SELECT is_eu, n_customers, total_revenue,
       CASE WHEN grand.g <> 0 THEN total_revenue / grand.g END AS share
FROM eu_groups, grand"""

MONTHLY_REVENUE_SQL = MODELS_SQL + """SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(nb_orders) AS BIGINT) AS nb_orders,
       CAST(SUM(CAST(total_revenue AS DECIMAL(28,6))) AS DOUBLE) AS total_revenue
FROM rpt_daily_revenue GROUP BY 1"""

STATUS_SUMMARY_SQL = MODELS_SQL + """SELECT status, count(*) AS nb_orders,
       CAST(SUM(CAST(amount AS DECIMAL(28,6))) AS DOUBLE) AS total_amount,
       coalesce(status IN ('paid', 'shipped'), false) AS counts_as_revenue
FROM fct_orders GROUP BY status"""

CUSTOMERS_WITHOUT_REVENUE_SQL = MODELS_SQL + """SELECT c.customer_id, c.full_name, c.country, c.signup_date
FROM dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM revenue_orders r WHERE r.customer_id = c.customer_id)"""

DAILY_REVENUE_BY_COUNTRY_SQL = MODELS_SQL + """SELECT r.order_date, c.country, count(*) AS nb_orders,
       CAST(SUM(CAST(r.amount AS DECIMAL(28,6))) AS DOUBLE) AS total_revenue
FROM revenue_orders r JOIN dim_customers c ON r.customer_id = c.customer_id
GROUP BY r.order_date, c.country"""

REVENUE_RECONCILIATION_SQL = MODELS_SQL + """, dim_keys AS (
  SELECT customer_id, count(*) AS k FROM dim_customers
  WHERE customer_id IS NOT NULL GROUP BY customer_id),
exact_totals AS (
  SELECT customer_id, SUM(CAST(amount AS DECIMAL(28,6))) AS total FROM revenue_orders GROUP BY customer_id)
SELECT
  coalesce((SELECT CAST(SUM(CAST(total_revenue AS DECIMAL(28,6))) AS DOUBLE) FROM rpt_daily_revenue), 0.0) AS daily_total,
  coalesce((SELECT CAST(SUM(CAST(total_revenue AS DECIMAL(28,6))) AS DOUBLE) FROM rpt_customer_revenue), 0.0) AS customer_total,
  coalesce((SELECT CAST(SUM(CAST(amount AS DECIMAL(28,6))) AS DOUBLE) FROM revenue_orders r
            WHERE r.customer_id IS NULL
               OR NOT EXISTS (SELECT 1 FROM dim_keys d WHERE d.customer_id = r.customer_id)), 0.0) AS unmatched_total,
  coalesce((SELECT CAST(SUM((d.k - 1) * t.total) AS DOUBLE)
            FROM dim_keys d JOIN exact_totals t ON d.customer_id = t.customer_id
            WHERE d.k > 1), 0.0) AS duplicated_total"""

SIGNUP_COHORT_REVENUE_SQL = MODELS_SQL + """, r AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS nb,
         SUM(CAST(amount AS DECIMAL(28,6))) AS rev
  FROM revenue_orders WHERE customer_id IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, count(*) AS k
  FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT c.signup_month, r.order_month, CAST(sum(c.k) AS BIGINT) AS n_customers,
       CAST(sum(r.nb * c.k) AS BIGINT) AS nb_orders, CAST(SUM(r.rev * c.k) AS DOUBLE) AS total_revenue
FROM r JOIN c ON r.customer_id = c.customer_id
GROUP BY 1, 2"""
