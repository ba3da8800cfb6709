"""Streaming jobs give the batch answer over many micro-batches and across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quayside.operators import marts, quality, staging
from quayside.operators.incremental import latest_per_key, replace_by_key
from quayside.plans import jobs
from quayside.sources.extracts import read_named_extract, stream_extract
from quayside.sources.schemas import ORDER_COLUMNS, ORDER_DELIVERIES, RAW_ORDERS
from quayside.streaming import jobs as streams
from tests.conftest import data_dir
from tests.helpers import canon, spark_rows


def _split(spark, df, folder, parts):
    """Write df as `parts` separate files, one per future micro-batch."""
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1).write.mode(
            "overwrite"
        ).parquet(os.path.join(folder, f"part{i}"))


@pytest.fixture()
def landing(scratch_root):
    return tempfile.mkdtemp(prefix="landing-", dir=scratch_root)


def _stream(spark, folder, schema):
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def test_daily_revenue_stream_equals_batch_across_restart(spark, warehouse, landing):
    orders = read_named_extract(spark, data_dir("sf0.001"), "raw_orders")
    _split(spark, orders, landing, 2)
    streams.stream_daily_revenue(warehouse, _stream(spark, landing, RAW_ORDERS), "daily")
    # More files arrive; the restarted job processes only those.
    _split(spark, orders, os.path.join(landing, "later"), 2)
    got = streams.stream_daily_revenue(warehouse, _stream(spark, landing, RAW_ORDERS), "daily")
    doubled = orders.unionByName(orders)
    want = marts.rpt_daily_revenue(marts.fct_orders(staging.stg_orders(doubled)))
    assert canon(spark_rows(got)) == canon(spark_rows(want))


def test_check_counts_stream_equals_batch(spark, warehouse, landing):
    folder = data_dir("odd")
    orders = read_named_extract(spark, folder, "raw_orders")
    customers = read_named_extract(spark, folder, "raw_customers")
    _split(spark, orders, landing, 3)
    got = streams.stream_check_counts(warehouse, _stream(spark, landing, RAW_ORDERS), customers, "checks")
    frames = {"raw_orders": orders, "raw_customers": customers}
    want = quality.run_checks(frames, quality.RAW_ORDER_CHECKS)
    assert canon(spark_rows(got)) == canon(spark_rows(want))
    again = streams.stream_check_counts(warehouse, _stream(spark, landing, RAW_ORDERS), customers, "checks")
    assert canon(spark_rows(again)) == canon(spark_rows(want))


def test_quarantine_stream_routes_each_record_once(spark, warehouse, landing):
    folder = data_dir("odd")
    deliveries = read_named_extract(spark, folder, "order_deliveries")
    customers = read_named_extract(spark, folder, "raw_customers")
    _split(spark, deliveries, landing, 3)
    clean, bad = streams.stream_quarantine_deliveries(
        warehouse, _stream(spark, landing, ORDER_DELIVERIES), customers, "quarantine"
    )
    assert clean.count() + bad.count() == deliveries.count()
    validated = quality.order_reasons(deliveries, customers.select("customer_id"), check_repeated_keys=False)
    _, want_bad = quality.split_quarantine(validated)
    assert canon(spark_rows(bad)) == canon(spark_rows(want_bad))


def test_upsert_stream_latest_extraction_wins(spark, warehouse, landing):
    folder = data_dir("sf0.001")
    orders = read_named_extract(spark, folder, "raw_orders")
    deliveries = read_named_extract(spark, folder, "order_deliveries")
    fact = warehouse.write_table(marts.fct_orders(staging.stg_orders(orders)), *jobs.FCT_ORDERS, note="build")
    _split(spark, deliveries, landing, 3)
    got = streams.stream_upsert_fct_orders(warehouse, _stream(spark, landing, ORDER_DELIVERIES), "upsert")
    typed = staging.stg_orders(deliveries, keep=("extracted_at",))
    want = replace_by_key(fact, latest_per_key(typed).select(*ORDER_COLUMNS))
    assert canon(spark_rows(got)) == canon(spark_rows(want))
    # Restart with nothing new: the fact stays the same.
    again = streams.stream_upsert_fct_orders(warehouse, _stream(spark, landing, ORDER_DELIVERIES), "upsert")
    assert canon(spark_rows(again)) == canon(spark_rows(want))


def test_single_file_source(spark, warehouse):
    folder = data_dir("sf0.001")
    stream = stream_extract(spark, os.path.join(folder, "raw_orders.parquet"), RAW_ORDERS)
    got = streams.stream_daily_revenue(warehouse, stream, "single")
    want = marts.rpt_daily_revenue(marts.fct_orders(staging.stg_orders(read_named_extract(spark, folder, "raw_orders"))))
    assert canon(spark_rows(got)) == canon(spark_rows(want))


def test_customer_report_refreshed_during_the_stream(spark, warehouse, landing):
    folder = data_dir("sf0.001")
    customers = read_named_extract(spark, folder, "raw_customers")
    orders = read_named_extract(spark, folder, "raw_orders")
    deliveries = read_named_extract(spark, folder, "order_deliveries")
    dim = marts.dim_customers(staging.stg_customers(customers))
    fact = marts.fct_orders(staging.stg_orders(orders))
    warehouse.write_tables({jobs.DIM_CUSTOMERS: dim, jobs.FCT_ORDERS: fact}, note="build")
    _split(spark, deliveries, landing, 3)
    got = streams.stream_customer_revenue(
        warehouse, _stream(spark, landing, ORDER_DELIVERIES), "report", report_every=1
    )
    typed = staging.stg_orders(deliveries, keep=("extracted_at",))
    upserted = replace_by_key(fact, latest_per_key(typed).select(*ORDER_COLUMNS))
    want = marts.rpt_customer_revenue(dim, upserted)
    assert canon(spark_rows(got)) == canon(spark_rows(want))
    notes = [r["note"] for r in warehouse.history(*jobs.RPT_CUSTOMER_REVENUE).collect()]
    assert len(notes) == 4  # after each of the three micro-batches, and once caught up
