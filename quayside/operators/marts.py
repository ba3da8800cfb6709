"""Marts: the customer dimension, the order fact and the two revenue reports.

Aggregation always happens before the join: orders are reduced to one row per customer
(partial aggregates map-side, so a guest account with millions of orders costs one row per
task in the shuffle) and only then joined to the dimension, which keeps the join input
proportional to the number of customers rather than orders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.numeric import exact_sum, zero_if_null
from quayside.operators.skew import attach_by_key
from quayside.operators.staging import (
    CLEAN_TEXT_CUSTOMERS_SQL,
    EU_COUNTRIES_SQL,
    STG_CUSTOMERS_SQL,
    STG_ORDERS_SQL,
)

# Statuses that count as revenue after lower-casing. Refunds are left out, not subtracted.
REVENUE_STATUSES = ("paid", "shipped")

DIM_CUSTOMER_COLUMNS = ["customer_id", "full_name", "email", "country", "signup_date"]
FCT_ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "amount", "status"]


def dim_customers(stg_customers: DataFrame, *, with_eu_flag: bool = False) -> DataFrame:
    """One row per staged customer row: no deduplication, surrogate key or history."""
    cols = DIM_CUSTOMER_COLUMNS + (["is_eu"] if with_eu_flag else [])
    return stg_customers.select(*cols)


def fct_orders(stg_orders: DataFrame) -> DataFrame:
    """One row per staged order row, every status included."""
    return stg_orders.select(*FCT_ORDER_COLUMNS)


def revenue_orders(fct: DataFrame, statuses: Iterable[str] = REVENUE_STATUSES) -> DataFrame:
    """Orders whose stored status is exactly one of `statuses` (NULL and ' paid' are not)."""
    return fct.where(F.col("status").isin(*statuses))


def customer_order_totals(revenue: DataFrame) -> DataFrame:
    """Per exact customer_id (NULL is a group): count, exact sum, first and last date."""
    return revenue.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("nb_orders"),
        exact_sum("amount").alias("total_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def rpt_customer_revenue(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Revenue per dimension row, zero-filled; repeated dimension rows stay repeated.

    Orders with a NULL or unknown customer_id count nowhere; a NULL dimension key matches
    nothing. Orders are aggregated first, so the join sees one row per customer on the order
    side however skewed the orders are; dimension rows with a NULL or often repeated key are
    spread over all tasks instead of meeting in one.
    """
    totals = customer_order_totals(revenue_orders(fct)).where(F.col("customer_id").isNotNull())
    joined = attach_by_key(dim.select("customer_id", "full_name", "country"), "customer_id", totals)
    return joined.select(
        "customer_id",
        "full_name",
        "country",
        zero_if_null("nb_orders").cast("bigint").alias("nb_orders"),
        zero_if_null("total_revenue").cast("double").alias("total_revenue"),
        "first_order_date",
        "last_order_date",
    )


def rpt_daily_revenue(fct: DataFrame) -> DataFrame:
    """Revenue orders per order_date (NULL date is one row); no gap filling.

    Orphan and NULL-customer orders count here. There are only a few hundred dates, so the
    partial aggregate leaves at most that many rows per task to shuffle.
    """
    return revenue_orders(fct).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("nb_orders"),
        exact_sum("amount").alias("total_revenue"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw extracts; every mart is a CTE of MODELS_SQL so that any
# query can select from the models by name.


def _exact_sum_sql(expr: str) -> str:
    return f"CAST(SUM(CAST({expr} AS DECIMAL(28,6))) AS DOUBLE)"


MODELS_SQL = f"""
WITH stg_customers AS ({STG_CUSTOMERS_SQL}),
stg_orders AS ({STG_ORDERS_SQL}),
dim_customers AS (
  SELECT customer_id, full_name, email, country, signup_date FROM stg_customers),
fct_orders AS (
  SELECT order_id, customer_id, order_date, amount, status FROM stg_orders),
revenue_orders AS (
  SELECT * FROM fct_orders WHERE status IN ('paid', 'shipped')),
customer_order_totals AS (
  SELECT customer_id, count(*) AS nb_orders, {_exact_sum_sql('amount')} AS total_revenue,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM revenue_orders GROUP BY customer_id),
rpt_customer_revenue AS (
  SELECT c.customer_id, c.full_name, c.country,
         CAST(coalesce(a.nb_orders, 0) AS BIGINT) AS nb_orders,
         CAST(coalesce(a.total_revenue, 0) AS DOUBLE) AS total_revenue,
         a.first_order_date, a.last_order_date
  FROM dim_customers c LEFT JOIN customer_order_totals a ON c.customer_id = a.customer_id),
rpt_daily_revenue AS (
  SELECT order_date, count(*) AS nb_orders, {_exact_sum_sql('amount')} AS total_revenue
  FROM revenue_orders GROUP BY order_date)
"""

STG_CUSTOMERS_VIEW_SQL = MODELS_SQL + "SELECT * FROM stg_customers"
STG_ORDERS_VIEW_SQL = MODELS_SQL + "SELECT * FROM stg_orders"
DIM_CUSTOMERS_SQL = MODELS_SQL + "SELECT * FROM dim_customers"
FCT_ORDERS_SQL = MODELS_SQL + "SELECT * FROM fct_orders"
REVENUE_ORDERS_SQL = MODELS_SQL + "SELECT * FROM revenue_orders"
CUSTOMER_ORDER_TOTALS_SQL = MODELS_SQL + "SELECT * FROM customer_order_totals"
RPT_CUSTOMER_REVENUE_SQL = MODELS_SQL + "SELECT * FROM rpt_customer_revenue"
RPT_DAILY_REVENUE_SQL = MODELS_SQL + "SELECT * FROM rpt_daily_revenue"

DIM_CUSTOMERS_WITH_EU_FLAG_SQL = (
    MODELS_SQL + f"SELECT *, country IN {EU_COUNTRIES_SQL} AS is_eu FROM dim_customers"
)

CLEAN_CUSTOMER_REVENUE_SQL = MODELS_SQL.replace(STG_CUSTOMERS_SQL, CLEAN_TEXT_CUSTOMERS_SQL) + (
    "SELECT * FROM rpt_customer_revenue"
)
