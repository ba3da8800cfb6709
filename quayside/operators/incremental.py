"""Incremental loading of the order fact: the date mark, the slice and the merge by key.

The mark is the latest non-NULL order_date of the current fact. It is used as a scalar
subquery, so it is computed inside the job that needs it rather than on the driver, and a
literal comparison against it reaches the Parquet scan of a stored, date-typed source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import iso_date
from quayside.operators.marts import MODELS_SQL
from quayside.operators.skew import are_few, computed_once, held_keys, split_by_possible_key, with_key_match
from quayside.operators.staging import stg_orders
from quayside.sources.schemas import ORDER_COLUMNS


def typed_extract(deliveries: DataFrame) -> DataFrame:
    """An order extract typed like staged orders, without delivery bookkeeping columns."""
    return stg_orders(deliveries.select(*ORDER_COLUMNS))


def date_mark(fact: DataFrame | None, column: str = "order_date") -> Column:
    """Latest non-NULL date of the fact as a scalar column; NULL when there is none."""
    if fact is None:
        return F.lit(None).cast("date")
    return fact.select(F.max(column)).scalar()


def taken_condition(mark: Column, lookback_days: int = 0, column: str = "order_date") -> Column:
    """Rows after mark minus lookback_days; every row when there is no mark."""
    if lookback_days < 0:
        raise ValueError("lookback_days must be 0 or more")
    after = F.col(column) > F.date_sub(mark, lookback_days)
    return mark.isNull() | F.coalesce(after, F.lit(False))


def incremental_slice(
    source: DataFrame, fact: DataFrame | None, lookback_days: int = 0, column: str = "order_date"
) -> DataFrame:
    """Source rows whose `column` is after the fact's mark on that column (strictly when
    lookback_days is 0).

    A source row with a NULL date is not taken while a mark exists; repeats are kept.
    """
    return source.where(taken_condition(date_mark(fact, column), lookback_days, column))


def replace_by_key(target: DataFrame, batch: DataFrame, key: str = "order_id") -> DataFrame:
    """Merge a batch into a table by key: batch rows replace every target row of their key.

    Target rows with a NULL key always stay and batch rows with a NULL key are added; a key
    repeated in the batch gives repeated rows.
    """
    return without_keys(target, batch, key).unionByName(batch.select(*target.columns))


def without_keys(target: DataFrame, batch: DataFrame, key: str = "order_id") -> DataFrame:
    """The target without the rows of the batch's keys; those with a NULL key stay.

    Only target rows whose key may be in the batch are shuffled. Batch keys stay repeated, which an
    anti join doesn't mind and which lets adaptive execution split a key with many target rows.
    """
    possible, others = split_by_possible_key(target, key, batch)
    return others.unionByName(possible.join(batch.select(key), key, "left_anti").select(*target.columns))


def apply_incremental(fact: DataFrame | None, extract: DataFrame, lookback_days: int = 0) -> DataFrame:
    """The fact after one date-based incremental load of a typed extract.

    Orders dated after the mark are mostly new. So the keys that they replace are found first,
    among those that may be theirs; while these are few, no row of the fact is shuffled.
    """
    taken = incremental_slice(extract, fact, lookback_days)
    if fact is None:
        return taken
    possible, _ = split_by_possible_key(fact.select("order_id"), "order_id", taken)
    replaced = computed_once(held_keys(possible, taken.select("order_id").distinct(), "order_id"))
    if not are_few(replaced, "order_id"):
        return replace_by_key(fact, taken)
    kept = fact.join(F.broadcast(replaced), "order_id", "left_anti")
    return kept.select(*fact.columns).unionByName(taken.select(*fact.columns))


def missed_rows(deliveries: DataFrame, fact: DataFrame | None) -> DataFrame:
    """Delivery rows a strict date-based load skips, with the reason.

    no_date: the order_date is NULL; changed_existing: an order already in the fact that is
    dated on or before the mark; late_new: a new order dated on or before the mark.
    """
    mark = date_mark(fact)
    typed = deliveries.withColumn("order_date", iso_date("order_date"))
    skipped = typed.where(mark.isNotNull() & ~F.coalesce(F.col("order_date") > mark, F.lit(False)))
    if fact is None:
        return skipped.withColumn("reason", F.lit(None).cast("string"))
    possible, _ = split_by_possible_key(fact.select("order_id"), "order_id", deliveries)
    flagged = with_key_match(skipped, "order_id", possible, "__in_fact")
    reason = (
        F.when(F.col("order_date").isNull(), F.lit("no_date"))
        .when(F.coalesce(F.col("__in_fact"), F.lit(False)), F.lit("changed_existing"))
        .otherwise(F.lit("late_new"))
    )
    return flagged.select(*typed.columns, reason.alias("reason"))


def latest_per_key(
    deliveries: DataFrame, key: str = "order_id", order_by: str = "extracted_at"
) -> DataFrame:
    """One row per non-NULL key: the record with the latest `order_by` value.

    Among records tied on that time, the greatest whole row wins, which makes the choice
    independent of arrival order. Implemented as max_by over a struct: an ordinary
    aggregate, so each task reduces its own rows before the shuffle.
    """
    others = [c for c in deliveries.columns if c != key]
    rank = F.struct(F.col(order_by), *[F.col(c) for c in others if c != order_by])
    best = F.max_by(F.struct(*[F.col(c) for c in others]), rank)
    return (
        deliveries.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best.alias("__r"))
        .select(key, *[F.col(f"__r.{c}").alias(c) for c in others])
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the extracts (raw_orders, order_deliveries), built on the model
# CTEs of the marts module.

_DELIVERIES_TYPED = """
  SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date,
         CAST(amount AS DOUBLE) AS amount, lower(status) AS status
  FROM order_deliveries"""

INCREMENTAL_CTES = MODELS_SQL + f""", src AS ({_DELIVERIES_TYPED}),
mark AS (SELECT max(order_date) AS m FROM fct_orders),
taken AS (SELECT src.* FROM src, mark WHERE mark.m IS NULL OR src.order_date > mark.m)
"""

INCREMENTAL_SLICE_SQL = INCREMENTAL_CTES + "SELECT * FROM taken"

INCREMENTAL_FCT_ORDERS_SQL = INCREMENTAL_CTES + """SELECT * FROM fct_orders t
WHERE t.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM taken b WHERE b.order_id = t.order_id)
UNION ALL SELECT * FROM taken"""

UPSERT_ORDERS_BY_KEY_SQL = INCREMENTAL_CTES + """SELECT * FROM fct_orders t
WHERE t.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM src b WHERE b.order_id = t.order_id)
UNION ALL SELECT * FROM src"""

INCREMENTAL_MISSED_ROWS_SQL = INCREMENTAL_CTES + """SELECT d.order_id, d.customer_id,
       CAST(d.order_date AS DATE) AS order_date, d.amount, d.status, d.batch_id, d.extracted_at,
       CASE WHEN d.order_date IS NULL THEN 'no_date'
            WHEN EXISTS (SELECT 1 FROM fct_orders f WHERE f.order_id = d.order_id) THEN 'changed_existing'
            ELSE 'late_new' END AS reason
FROM order_deliveries d, mark
WHERE mark.m IS NOT NULL
  AND (d.order_date IS NULL OR CAST(d.order_date AS DATE) <= mark.m)"""

# Closed form of applying the batches one after another: the mark before batch k is the
# latest of the starting mark and every earlier batch's latest date, and a key ends with the
# rows of the last batch that took it.
REPLAY_DELIVERIES_SQL = MODELS_SQL + """, dl AS (
  SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date,
         CAST(amount AS DOUBLE) AS amount, lower(status) AS status, batch_id
  FROM order_deliveries),
batch_max AS (SELECT batch_id, max(order_date) AS bmax FROM dl GROUP BY batch_id),
start AS (SELECT max(order_date) AS m FROM fct_orders),
prior AS (
  SELECT batch_id,
         max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM batch_max),
marks AS (
  SELECT p.batch_id,
         CASE WHEN s.m IS NULL THEN p.pm WHEN p.pm IS NULL THEN s.m ELSE greatest(s.m, p.pm) END AS mark
  FROM prior p, start s),
taken AS (
  SELECT dl.* FROM dl JOIN marks USING (batch_id)
  WHERE marks.mark IS NULL OR dl.order_date > marks.mark),
last_batch AS (
  SELECT order_id, max(batch_id) AS lb FROM taken WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT * FROM fct_orders f
WHERE f.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM last_batch l WHERE l.order_id = f.order_id)
UNION ALL
SELECT t.order_id, t.customer_id, t.order_date, t.amount, t.status FROM taken t
WHERE t.order_id IS NULL
   OR t.batch_id = (SELECT l.lb FROM last_batch l WHERE l.order_id = t.order_id)"""

# Latest delivery per key (ties broken by the whole row, greatest first), merged into the fact.
STREAM_UPSERT_FCT_ORDERS_SQL = MODELS_SQL + """, dl AS (
  SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date,
         CAST(amount AS DOUBLE) AS amount, lower(status) AS status, extracted_at
  FROM order_deliveries WHERE order_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY extracted_at DESC, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
             amount DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM dl),
latest AS (SELECT order_id, customer_id, order_date, amount, status FROM ranked WHERE rn = 1),
upserted AS (
  SELECT * FROM fct_orders f
  WHERE f.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM latest l WHERE l.order_id = f.order_id)
  UNION ALL SELECT * FROM latest)
"""
