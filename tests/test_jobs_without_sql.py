"""Jobs whose rows are open or random, checked against brute force, subsets and laws."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from quayside import apps
from quayside.functions.numeric import exact_sum
from quayside.operators import marts, reports, staging
from quayside.sources.extracts import read_named_extract
from tests.helpers import canon, spark_rows


def _models(spark, folder):
    dim = marts.dim_customers(staging.stg_customers(read_named_extract(spark, folder, "raw_customers")))
    fct = marts.fct_orders(staging.stg_orders(read_named_extract(spark, folder, "raw_orders")))
    return dim, fct


def test_previews_are_subsets(spark, folder):
    dim, fct = _models(spark, folder)
    for job, table in ((apps.preview_dim_customers, dim), (apps.preview_fct_orders, fct)):
        rows = spark_rows(job(spark, folder))
        assert len(rows) == min(5, table.count())
        everything = spark_rows(table)
        for r in rows:
            assert rows.count(r) <= everything.count(r)


def test_ordered_preview(spark, folder):
    dim, _ = _models(spark, folder)
    got = [r["customer_id"] for r in reports.preview(dim, 5, ["customer_id"]).collect()]
    keys = sorted(r["customer_id"] for r in dim.select("customer_id").collect() if r["customer_id"] is not None)
    assert got == keys[:5]


def test_generated_tables_follow_the_extract_sizes(spark, folder):
    n_c = read_named_extract(spark, folder, "raw_customers").count()
    n_o = read_named_extract(spark, folder, "raw_orders").count()
    customers = apps.generate_customers(spark, folder)
    orders = apps.generate_orders(spark, folder)
    assert customers.count() == n_c and customers.select("customer_id").distinct().count() == n_c
    assert orders.count() == n_o and orders.where(F.col("order_id").isNull()).count() == 0
    assert customers.columns == read_named_extract(spark, folder, "raw_customers").columns


def _u(seed, field, ident):
    return (int(hashlib.md5(f"{seed}:{field}:{ident}".encode()).hexdigest()[:13], 16) + 0.5) / 2**52


def test_orphan_demo_returns_exactly_the_changed_rows(spark, folder):
    got = spark_rows(apps.orphan_check_demo(spark, folder))
    assert got and all(r[1].startswith("X") for r in got)
    generated = apps.generate_orders(spark, folder)
    want = [r for r in spark_rows(generated) if _u(42, "orphan", r[0]) < 0.02]
    assert sorted(r[0] for r in got) == sorted(r[0] for r in want)


def test_inject_orphans_changes_only_customer_keys(spark, folder):
    raw = read_named_extract(spark, folder, "raw_orders")
    changed = apps.inject_orphans(spark, folder)
    assert changed.count() == raw.count()
    restored = changed.withColumn(
        "customer_id",
        F.when(F.col("customer_id").startswith("X") & F.col("order_id").isNotNull(),
               F.expr("substring(customer_id, 2)")).otherwise(F.col("customer_id")),
    )
    assert canon(spark_rows(restored)) == canon(spark_rows(raw))


def test_daily_by_country_sums_to_revenue_by_country(spark, folder):
    by_day = apps.daily_revenue_by_country(spark, folder)
    rolled = by_day.groupBy("country").agg(
        F.sum("nb_orders").cast("bigint").alias("nb_orders"), exact_sum("total_revenue").alias("total_revenue")
    )
    by_country = apps.revenue_by_country(spark, folder).where(F.col("nb_orders") > 0).select(
        "country", "nb_orders", "total_revenue"
    )
    assert canon(spark_rows(rolled)) == canon(spark_rows(by_country))


def test_monthly_equals_direct_grouping(spark, folder):
    _, fct = _models(spark, folder)
    direct = marts.revenue_orders(fct).groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("nb_orders"), exact_sum("amount").alias("total_revenue")
    )
    assert canon(spark_rows(apps.monthly_revenue(spark, folder))) == canon(spark_rows(direct))


def test_reconciliation_law(spark, folder):
    r = apps.revenue_reconciliation(spark, folder).first()
    assert abs(r["customer_total"] - (r["daily_total"] - r["unmatched_total"] + r["duplicated_total"])) < 1e-6


def test_report_rows_equal_dimension_rows(spark, folder):
    dim, fct = _models(spark, folder)
    assert marts.rpt_customer_revenue(dim, fct).count() == dim.count()
    without = reports.customers_without_revenue(dim, fct).count()
    report = marts.rpt_customer_revenue(dim, fct)
    assert without == report.where(F.col("nb_orders") == 0).count()
