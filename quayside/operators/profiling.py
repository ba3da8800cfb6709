"""Profiles of the delivery stream and of the warehouse's columns.

What each batch brings and how restated orders change are aggregations over the deliveries with
one skew-safe key lookup into the fact, so they cost one pass over the deliveries plus the fact's
key column. Columns are described by one pass over their table and one over their distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import iso_date
from quayside.operators.incremental import date_mark
from quayside.operators.marts import MODELS_SQL
from quayside.operators.skew import attach_by_key, with_key_match


def delivery_batch_profile(deliveries: DataFrame, fact: DataFrame) -> DataFrame:
    """Per delivery batch: rows, NULL keys, new and restated orders, rows a strict date-based
    load would take or skip, and the extraction time span.

    Restated orders have a key already in the fact; new orders have a key it does not hold.
    The taken/skipped split uses the fact's latest order day as the mark.
    """
    mark = date_mark(fact)
    flagged = with_key_match(deliveries, "order_id", fact.select("order_id"), "__known")
    day = iso_date("order_date")
    taken = mark.isNull() | F.coalesce(day > mark, F.lit(False))
    return flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("order_id").isNull()).alias("n_null_order_id"),
        F.count_if(F.col("order_id").isNotNull() & ~F.col("__known")).alias("n_new_orders"),
        F.count_if(F.coalesce(F.col("__known"), F.lit(False))).alias("n_restated_orders"),
        F.count_if(taken).alias("n_taken"),
        F.count_if(~taken).alias("n_skipped"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
    )


def status_transitions(deliveries: DataFrame, fact: DataFrame) -> DataFrame:
    """Counts of (previous status, delivered status) over deliveries of orders already in
    the fact. The previous status is the stored status of the order (the greatest one when
    the fact holds the key on several rows); the delivered status is lower-cased like staging.
    """
    previous = (
        fact.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max("status").alias("previous_status"), F.lit(True).alias("__known"))
    )
    matched = attach_by_key(deliveries.select("order_id", "status"), "order_id", previous)
    return (
        matched.where(F.col("__known"))
        .groupBy("previous_status", F.lower("status").alias("delivered_status"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def reconcile_deliveries(landed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per batch_id, rows of both tables and the copies of records that one has more of.

    Records are equal if order_id, batch_id and extracted_at are, NULL equal to NULL. n_missing
    counts copies that landed and were not loaded, n_surplus those loaded without having landed.
    """
    keys = ["order_id", "batch_id", "extracted_at"]
    both = landed.select(*keys, F.lit(1).alias("in"), F.lit(0).alias("out"))
    both = both.unionByName(loaded.select(*keys, F.lit(0).alias("in"), F.lit(1).alias("out")))
    records = both.groupBy(*keys).agg(F.sum("in").alias("landed"), F.sum("out").alias("loaded"))
    more = F.col("landed") - F.col("loaded")
    return records.groupBy("batch_id").agg(
        F.sum("landed").alias("n_landed"),
        F.sum("loaded").alias("n_loaded"),
        F.sum(F.greatest(more, F.lit(0))).alias("n_missing"),
        F.sum(F.greatest(-more, F.lit(0))).alias("n_surplus"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of the named tables: type, rows, NULLs, distinct values and range.

    Text and dates have their range as text, numbers as numbers. Distinct values of double columns
    are not counted. Only the distinct values are shuffled, so a common value and a column with many
    values are both spread over tasks; all else comes from one pass without a shuffle. A table and the
    views over it share that pass.
    """
    return reduce(DataFrame.unionByName, (_profile(name, df) for name, df in tables.items()))


def _profile(name: str, df: DataFrame) -> DataFrame:
    columns = [(i, c, t) for i, (c, t) in enumerate(df.dtypes, 1)]
    ranges, sizes = [], [F.count(F.lit(1)).alias("n_rows")]
    for i, c, t in columns:
        kind = "string" if t in ("string", "date") else "double"
        value = (F.col(c) if t in ("string", "date", "double", "bigint") else F.lit(None)).cast(kind)
        sizes += [F.count(c).alias(f"n{i}"), F.min(value).alias(f"low{i}"), F.max(value).alias(f"high{i}")]
        shown = [F.col(f"{end}{i}") if kind == k else F.lit(None).cast(k) for k in ("string", "double") for end in ("low", "high")]
        names = ("smallest", "largest", "smallest_number", "largest_number")
        ranges.append(
            F.struct(
                F.lit(i).alias("position"),
                F.lit(c).alias("column_name"),
                F.lit(t).alias("data_type"),
                (F.col("n_rows") - F.col(f"n{i}")).alias("n_nulls"),
                *[v.alias(name) for v, name in zip(shown, names)],
            )
        )
    # Spark merges scalar subqueries that read the same files, but not other aggregates.
    row = df.agg(*sizes).select(F.struct("*")).scalar()
    found = df.sparkSession.range(1).select(row.alias("row")).select("row.*").select("n_rows", F.inline(F.array(*ranges)))
    cells = [
        F.struct(F.lit(i).alias("position"), (F.lit(None) if t == "double" else F.col(c)).cast("string").alias("text"))
        for i, c, t in columns
    ]
    values = df.select(F.inline(F.array(*cells))).where("text IS NOT NULL").distinct()
    distinct = values.groupBy("position").agg(F.count(F.lit(1)).alias("n_distinct"))
    return found.join(distinct, "position", "left").select(
        F.lit(name).alias("table_name"),
        "column_name",
        F.col("position").cast("bigint").alias("position"),
        "data_type",
        "n_rows",
        "n_nulls",
        F.when(F.col("data_type") != "double", F.coalesce("n_distinct", F.lit(0))).alias("n_distinct"),
        "smallest",
        "largest",
        "smallest_number",
        "largest_number",
    )


# ---------------------------------------------------------------- reference SQL

DELIVERY_BATCH_PROFILE_SQL = MODELS_SQL + """, mark AS (SELECT max(order_date) AS m FROM fct_orders),
d AS (
  SELECT o.*, CAST(o.order_date AS DATE) AS od,
         EXISTS (SELECT 1 FROM fct_orders f WHERE f.order_id = o.order_id) AS known
  FROM order_deliveries o)
SELECT batch_id, count(*) AS n_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS n_null_order_id,
       count(*) FILTER (WHERE order_id IS NOT NULL AND NOT known) AS n_new_orders,
       count(*) FILTER (WHERE known) AS n_restated_orders,
       count(*) FILTER (WHERE m IS NULL OR od > m) AS n_taken,
       count(*) FILTER (WHERE NOT (m IS NULL OR coalesce(od > m, false))) AS n_skipped,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM d, mark GROUP BY batch_id"""

STATUS_TRANSITIONS_SQL = MODELS_SQL + """, prev AS (
  SELECT order_id, max(status) AS previous_status FROM fct_orders
  WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT p.previous_status, lower(d.status) AS delivered_status, count(*) AS n_rows
FROM order_deliveries d JOIN prev p ON d.order_id = p.order_id
GROUP BY 1, 2"""
