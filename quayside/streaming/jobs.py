"""Structured Streaming jobs over arriving order extracts.

Every job reads its extract with `readStream`, keeps progress in a checkpoint folder inside
the warehouse (`Warehouse.stream_checkpoint(name)`), and writes through `foreachBatch` into
folders keyed by the micro-batch id with overwrite mode. Spark replays an unfinished
micro-batch with the same id and the same input after a restart, and the overwrite makes
that replay idempotent, so each record lands exactly once whatever the restarts. Restarting
a job means running it again with the same `name`.

Two kinds of state are used:

* Spark's state store, for the daily revenue report: a streaming aggregation with one state
  row per order date, emitted in complete mode (the report is small by construction).
* Append-only per-batch logs in the warehouse, for keyed state that grows with the data
  (delivered orders, order-key counts). Each batch is pre-aggregated before it is written,
  and readers combine the logs with ordinary batch aggregations; `finalize` style steps
  compact the logs into a new table version.

`run_until_caught_up` uses the availableNow trigger: the job processes everything present,
in as many micro-batches as the source options ask for, and stops.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.numeric import exact_sum
from quayside.operators import marts
from quayside.operators.incremental import STREAM_UPSERT_FCT_ORDERS_SQL, latest_per_key, replace_by_key
from quayside.operators.quality import ACCEPTED_STATUSES, order_reasons, split_quarantine
from quayside.operators.skew import key_counts
from quayside.operators.staging import stg_orders
from quayside.plans.jobs import DIM_CUSTOMERS, FCT_ORDERS, RPT_CUSTOMER_REVENUE, RPT_DAILY_REVENUE
from quayside.plans.warehouse import Warehouse
from quayside.sources.schemas import CHECK_SUMMARY, ORDER_COLUMNS


def run_until_caught_up(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    """Run a foreachBatch sink over everything available, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _epoch_path(folder: str, epoch_id: int) -> str:
    return posixpath.join(folder, f"epoch={epoch_id}")


def _read_epochs(wh: Warehouse, folder: str, schema) -> DataFrame:
    """All per-batch outputs under folder, without the epoch column."""
    try:
        df = wh.spark.read.schema(schema).parquet(folder)
    except AnalysisException:
        return wh.spark.createDataFrame([], schema)
    return df.select(*[f.name for f in schema.fields])


# ------------------------------------------------------------------ daily revenue


def stream_daily_revenue(wh: Warehouse, orders_stream: DataFrame, name: str) -> DataFrame:
    """Keep rpt_daily_revenue current while raw order records stream in.

    No watermark is set, so no record is ever dropped as late: the state keeps one row per
    order date (a few hundred rows per year). Each micro-batch writes the whole report as a
    new version; the decimal sums make it independent of arrival order and batching.
    """
    report = (
        marts.revenue_orders(stg_orders(orders_stream))
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("nb_orders"), exact_sum("amount").alias("total_revenue"))
    )

    note = f"stream {name} batch "

    def publish(batch: DataFrame, epoch_id: int) -> None:
        wh.write_table(batch, *RPT_DAILY_REVENUE, note=f"{note}{epoch_id}")

    run_until_caught_up(report, wh.stream_checkpoint(name), publish, output_mode="complete")
    if wh.history(*RPT_DAILY_REVENUE).where(F.col("note").startswith(note)).isEmpty():
        # Nothing has ever arrived: the report is empty, not what another job left there.
        wh.write_table(wh.spark.createDataFrame([], report.schema), *RPT_DAILY_REVENUE, note=f"stream {name}")
    return wh.read(*RPT_DAILY_REVENUE)


# ------------------------------------------------------------------ check counts

_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)

def stream_check_counts(wh: Warehouse, orders_stream: DataFrame, customers: DataFrame, name: str) -> DataFrame:
    """Running failure counts of the five raw-order checks while orders stream in.

    Each micro-batch is reduced to per-key partial counts (order keys, unlisted statuses) and
    per-check totals (NULL keys, orphan rows against the static customer table) and logged.
    The summary combines the logs, so a key repeated in far-apart batches still counts once
    as repeated.
    """
    folder = posixpath.join(wh.stream_checkpoint(name), "partials")
    parent_keys = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()

    def log_partials(batch: DataFrame, epoch_id: int) -> None:
        per_key = key_counts(batch, "order_id", "n").select(
            F.lit("order_id").alias("kind"), F.col("order_id").alias("value"), "n"
        )
        nulls = batch.agg(
            F.count_if(F.col("order_id").isNull()).alias("order_id_null"),
            F.count_if(F.col("customer_id").isNull()).alias("customer_id_null"),
        ).select(
            F.explode(
                F.array(
                    F.struct(F.lit("order_id_null").alias("kind"), F.col("order_id_null").alias("n")),
                    F.struct(F.lit("customer_id_null").alias("kind"), F.col("customer_id_null").alias("n")),
                )
            ).alias("s")
        ).select(F.col("s.kind").alias("kind"), F.lit(None).cast("string").alias("value"), F.col("s.n").alias("n"))
        orphans = (
            key_counts(batch, "customer_id", "n")
            .join(parent_keys, "customer_id", "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))
            .select(F.lit("orphan").alias("kind"), F.lit(None).cast("string").alias("value"), "n")
        )
        statuses = (
            batch.where(F.col("status").isNotNull() & ~F.col("status").isin(*ACCEPTED_STATUSES))
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit("status").alias("kind"), F.col("status").alias("value"), "n")
        )
        out = per_key.unionByName(nulls).unionByName(orphans).unionByName(statuses)
        out.write.mode("overwrite").parquet(_epoch_path(folder, epoch_id))

    run_until_caught_up(orders_stream, wh.stream_checkpoint(name) + "/checkpoint", log_partials)
    return check_counts_from_partials(wh, folder)


def check_counts_from_partials(wh: Warehouse, folder: str) -> DataFrame:
    """Combine logged partial counts into the five raw-order check rows."""
    parts = _read_epochs(wh, folder, _PARTIAL_SCHEMA)
    repeated = (
        parts.where(F.col("kind") == "order_id")
        .groupBy("value")
        .agg(F.sum("n").alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("v"))
        .select(F.lit("unique").alias("check"), F.lit("order_id").alias("column_name"), "v")
    )

    def total(kind: str, check: str, column: str) -> DataFrame:
        return parts.where(F.col("kind") == kind).agg(F.sum("n").alias("v")).select(
            F.lit(check).alias("check"), F.lit(column).alias("column_name"), "v"
        )

    statuses = (
        parts.where(F.col("kind") == "status")
        .agg(F.count_distinct("value").alias("v"))
        .select(F.lit("accepted_values").alias("check"), F.lit("status").alias("column_name"), "v")
    )
    stacked = (
        repeated.unionByName(total("order_id_null", "not_null", "order_id"))
        .unionByName(total("customer_id_null", "not_null", "customer_id"))
        .unionByName(total("orphan", "relationships", "customer_id"))
        .unionByName(statuses)
    )
    rows = stacked.collect()
    out = [
        (r["check"], "raw_orders", r["column_name"], int(r["v"] or 0), int(r["v"] or 0) == 0)
        for r in rows
    ]
    return wh.spark.createDataFrame(out, CHECK_SUMMARY)


# ------------------------------------------------------------------ quarantine


def stream_quarantine_deliveries(
    wh: Warehouse, deliveries_stream: DataFrame, customers: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Validate delivery records as they arrive; returns (clean, quarantined) tables.

    Reasons are those of the raw-order validation except order_id_repeated, because
    deliveries restate keys on purpose. Each micro-batch is validated with the skew-safe key
    join against the static customers, cached for its two outputs, and written to the clean
    and the quarantine log under its batch id.
    """
    root = wh.stream_checkpoint(name)
    clean_dir, bad_dir = posixpath.join(root, "clean"), posixpath.join(root, "quarantine")
    customer_keys = customers.select("customer_id")

    def route(batch: DataFrame, epoch_id: int) -> None:
        validated = order_reasons(batch, customer_keys, check_repeated_keys=False).persist()
        try:
            clean, bad = split_quarantine(validated)
            clean.write.mode("overwrite").parquet(_epoch_path(clean_dir, epoch_id))
            bad.write.mode("overwrite").parquet(_epoch_path(bad_dir, epoch_id))
        finally:
            validated.unpersist()

    schema = deliveries_stream.schema
    run_until_caught_up(deliveries_stream, posixpath.join(root, "checkpoint"), route)
    bad_schema = T.StructType(schema.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])
    return _read_epochs(wh, clean_dir, schema), _read_epochs(wh, bad_dir, bad_schema)


# ------------------------------------------------------------------ upsert


def stream_upsert_fct_orders(
    wh: Warehouse,
    deliveries_stream: DataFrame,
    name: str,
    on_compacted: Callable[[DataFrame], None] | None = None,
    compact_every: int | None = None,
) -> DataFrame:
    """Apply streamed deliveries to fct_orders by order key, latest extraction winning.

    Each micro-batch keeps, per order key, its latest record (ties broken by whole row, so
    arrival order never matters) and logs it; records with a NULL order_id are set aside in
    their own log. Compacting writes a new fact version: the newest version that this stream
    did not write itself, minus every delivered key, plus the latest delivered record of
    each key. Orders that another job adds to the fact therefore stay when the stream
    restarts. Compaction rewrites the fact, so it runs once the job has caught
    up and, with compact_every, also after every that many micro-batches; `on_compacted`
    receives each new fact version (to refresh what is built from it).
    """
    root = wh.stream_checkpoint(name)
    changes_dir, null_dir = posixpath.join(root, "changes"), posixpath.join(root, "null_keys")
    note = f"stream {name}"
    _base(wh, note)
    typed = _typed_with_time(deliveries_stream)

    def compact() -> DataFrame:
        changes = _read_epochs(wh, changes_dir, typed.schema)
        latest = latest_per_key(changes, "order_id", "extracted_at").select(*ORDER_COLUMNS)
        fact = wh.write_table(replace_by_key(_base(wh, note), latest, "order_id"), *FCT_ORDERS, note=note)
        if on_compacted is not None:
            on_compacted(fact)
        return fact

    def log_changes(batch: DataFrame, epoch_id: int) -> None:
        # The micro-batch feeds two writes; it is bounded by the trigger size, so it is kept
        # for the duration of this batch instead of being read from the source twice.
        batch.persist()
        try:
            latest_per_key(batch, "order_id", "extracted_at").write.mode("overwrite").parquet(
                _epoch_path(changes_dir, epoch_id)
            )
            batch.where(F.col("order_id").isNull()).write.mode("overwrite").parquet(
                _epoch_path(null_dir, epoch_id)
            )
        finally:
            batch.unpersist()
        if compact_every and (epoch_id + 1) % compact_every == 0:
            compact()

    run_until_caught_up(typed, posixpath.join(root, "checkpoint"), log_changes)
    return compact()


def _typed_with_time(deliveries: DataFrame) -> DataFrame:
    """Deliveries typed like staged orders, keeping the extraction time that orders them."""
    return stg_orders(deliveries, keep=("extracted_at",))


def _base(wh: Warehouse, note: str) -> DataFrame:
    """The newest fact version that was not committed under the stream's note."""
    others = wh.history(*FCT_ORDERS).where(~F.col("note").eqNullSafe(note))
    newest = others.agg(F.max_by("path", "version")).first()[0]
    if newest is None:
        raise LookupError("fct_orders must exist before deliveries are streamed into it")
    return wh.spark.read.parquet(newest)


def stream_customer_revenue(
    wh: Warehouse, deliveries_stream: DataFrame, name: str, report_every: int | None = None
) -> DataFrame:
    """Keep rpt_customer_revenue current while deliveries stream into the fact.

    Every compaction of the streamed fact (after every `report_every` micro-batches, and once
    the job has caught up) rebuilds the report from that fact version and the unchanged
    dimension, so a restated order counts only with its latest values.
    """
    dim = wh.read(*DIM_CUSTOMERS)

    def refresh(fact: DataFrame) -> None:
        wh.write_table(marts.rpt_customer_revenue(dim, fact), *RPT_CUSTOMER_REVENUE, note=f"stream {name}")

    stream_upsert_fct_orders(wh, deliveries_stream, name, on_compacted=refresh, compact_every=report_every)
    return wh.read(*RPT_CUSTOMER_REVENUE)


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the extracts, built on the model CTEs of the marts module.

STREAM_UPSERT_RESULT_SQL = STREAM_UPSERT_FCT_ORDERS_SQL + "SELECT * FROM upserted"

STREAM_CUSTOMER_REVENUE_SQL = STREAM_UPSERT_FCT_ORDERS_SQL + """, up_totals AS (
  SELECT customer_id, count(*) AS nb_orders,
         CAST(SUM(CAST(amount AS DECIMAL(28,6))) AS DOUBLE) AS total_revenue,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM upserted WHERE status IN ('paid', 'shipped') GROUP BY customer_id)
SELECT c.customer_id, c.full_name, c.country,
       CAST(coalesce(a.nb_orders, 0) AS BIGINT) AS nb_orders,
       CAST(coalesce(a.total_revenue, 0) AS DOUBLE) AS total_revenue,
       a.first_order_date, a.last_order_date
FROM dim_customers c LEFT JOIN up_totals a ON c.customer_id = a.customer_id"""
