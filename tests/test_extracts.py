"""Extracts of many part files: each is checked, by a number of jobs that doesn't depend on theirs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayside.sources.extracts import SchemaMismatch, extract_path, read_named_extract
from tests.conftest import data_dir
from tests.helpers import canon, spark_rows


def _jobs(spark, action) -> int:
    """Spark jobs that an action starts."""
    group = f"count-{id(action)}"
    spark.sparkContext.setJobGroup(group, "")
    action()
    spark.sparkContext.setJobGroup("", "")
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


@pytest.mark.parametrize("name", ["raw_customers", "raw_orders", "order_deliveries", "customer_deliveries", "delivery_arrivals"])
def test_parts_hold_what_the_single_file_held(spark, tmp_path, folder, name):
    whole = read_named_extract(spark, folder, name)
    whole.repartition(5).write.parquet(extract_path(str(tmp_path), name))
    assert canon(spark_rows(read_named_extract(spark, str(tmp_path), name))) == canon(spark_rows(whole))


def test_jobs_do_not_grow_with_files(spark, tmp_path):
    orders = read_named_extract(spark, data_dir(), "raw_orders")
    counts = []
    for n in (2, 60):
        orders.repartition(n).write.parquet(extract_path(str(tmp_path / str(n)), "raw_orders"))
        counts.append(_jobs(spark, lambda n=n: read_named_extract(spark, str(tmp_path / str(n)), "raw_orders")))
    assert counts[0] == counts[1] <= 4


@pytest.mark.parametrize(
    "change",
    [
        lambda d: d.drop("order_id"),
        lambda d: d.drop("amount"),
        lambda d: d.withColumn("more", F.lit(1)),
        lambda d: d.withColumnRenamed("status", "state"),
        lambda d: d.withColumn("amount", F.col("amount").cast("string")),
        lambda d: d.withColumn("order_date", F.col("order_date").cast("date")),
    ],
    ids=["key missing", "amount missing", "one more", "renamed", "amount as text", "day as date"],
)
def test_one_deviating_file_among_many_is_refused(spark, tmp_path, change):
    orders = read_named_extract(spark, data_dir(), "raw_orders")
    path = extract_path(str(tmp_path), "raw_orders")
    orders.repartition(20).write.parquet(path)
    change(orders.limit(3)).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_named_extract(spark, str(tmp_path), "raw_orders")

