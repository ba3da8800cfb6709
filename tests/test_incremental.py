"""Date-based incremental loads, merges by key and the batch replay."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.operators import incremental, skew
from quayside.plans import jobs
from quayside.sources.schemas import ORDER_DELIVERIES, ORDERS
from tests.helpers import canon, spark_rows

D = dt.date
TARGET = [
    ("O1", "C1", D(2024, 3, 1), 10.0, "created"),
    ("O2", "C1", D(2024, 3, 2), 20.0, "paid"),
    ("O3", "C2", D(2024, 3, 2), 30.0, "created"),
    ("O6", "C3", D(2024, 3, 1), 60.0, "paid"),
]
SOURCE = [
    ("O1", "C1", D(2024, 3, 1), 10.0, "paid"),
    ("O2", "C1", D(2024, 3, 4), 20.0, "shipped"),
    ("O3", "C2", D(2024, 3, 2), 30.0, "paid"),
    ("O4", "C2", D(2024, 3, 2), 40.0, "paid"),
    ("O5", "C3", D(2024, 3, 3), 50.0, "paid"),
]


def _state(df):
    return {r["order_id"]: (r["order_date"], r["status"]) for r in df.collect()}


@pytest.mark.parametrize(
    "lookback,expected",
    [
        (0, {"O1": (D(2024, 3, 1), "created"), "O2": (D(2024, 3, 4), "shipped"), "O3": (D(2024, 3, 2), "created"),
             "O5": (D(2024, 3, 3), "paid"), "O6": (D(2024, 3, 1), "paid")}),
        (1, {"O1": (D(2024, 3, 1), "created"), "O2": (D(2024, 3, 4), "shipped"), "O3": (D(2024, 3, 2), "paid"),
             "O4": (D(2024, 3, 2), "paid"), "O5": (D(2024, 3, 3), "paid"), "O6": (D(2024, 3, 1), "paid")}),
    ],
)
def test_incremental_cases(spark, lookback, expected):
    target, source = spark.createDataFrame(TARGET, ORDERS), spark.createDataFrame(SOURCE, ORDERS)
    once = incremental.apply_incremental(target, source, lookback)
    assert _state(once) == expected
    if lookback == 0:
        twice = incremental.apply_incremental(once, source, 0)
        assert canon(spark_rows(twice)) == canon(spark_rows(once))


def test_missing_or_empty_target_takes_everything(spark):
    source = spark.createDataFrame(SOURCE, ORDERS)
    assert incremental.apply_incremental(None, source).count() == 5
    empty = spark.createDataFrame([], ORDERS)
    assert incremental.apply_incremental(empty, source).count() == 5


def test_null_keys_stay_and_are_added(spark):
    target = spark.createDataFrame(TARGET + [(None, "C9", D(2024, 3, 1), 1.0, "paid")], ORDERS)
    batch = spark.createDataFrame([(None, "C8", D(2024, 3, 9), 2.0, "paid"), ("O1", "C1", D(2024, 3, 9), 3.0, "paid"),
                                   ("O1", "C1", D(2024, 3, 9), 3.0, "paid")], ORDERS)
    merged = incremental.replace_by_key(target, batch)
    rows = spark_rows(merged)
    assert sum(1 for r in rows if r[0] is None) == 2
    assert sum(1 for r in rows if r[0] == "O1") == 2
    assert all(r[2] == D(2024, 3, 9) for r in rows if r[0] == "O1")


def test_upsert_law_keys_absent_from_batch_unchanged(spark):
    target, batch = spark.createDataFrame(TARGET, ORDERS), spark.createDataFrame(SOURCE[:2], ORDERS)
    merged = incremental.replace_by_key(target, batch)
    again = incremental.replace_by_key(merged, batch)
    assert canon(spark_rows(merged)) == canon(spark_rows(again))
    untouched = merged.where(~F.col("order_id").isin("O1", "O2"))
    assert canon(spark_rows(untouched)) == canon([r for r in TARGET if r[0] not in ("O1", "O2")])


def test_missed_rows_reasons(spark):
    target = spark.createDataFrame(TARGET, ORDERS)
    ts = dt.datetime(2024, 3, 5, 1, 0)
    deliveries = spark.createDataFrame(
        [
            ("O1", "C1", "2024-03-01", 10.0, "paid", 1, ts),
            ("O9", "C1", "2024-03-02", 10.0, "paid", 1, ts),
            ("O7", "C1", None, 10.0, "paid", 1, ts),
            ("O8", "C1", "2024-03-05", 10.0, "paid", 1, ts),
        ],
        ORDER_DELIVERIES,
    )
    got = {r["order_id"]: r["reason"] for r in incremental.missed_rows(deliveries, target).collect()}
    assert got == {"O1": "changed_existing", "O9": "late_new", "O7": "no_date"}


def _batches(spark):
    ts = dt.datetime(2024, 3, 5, 1, 0)
    rows = [
        ("O2", "C1", "2024-03-03", 21.0, "shipped", 1, ts),
        ("O7", "C1", "2024-03-03", 70.0, "paid", 1, ts),
        ("O8", "C4", "2024-03-02", 80.0, "paid", 2, ts),
        ("O7", "C1", "2024-03-04", 71.0, "refunded", 2, ts),
        ("O9", "C5", "2024-03-04", 90.0, "paid", 3, ts),
        (None, "C5", "2024-03-06", 1.0, "paid", 3, ts),
        ("O2", "C1", "2024-03-06", 22.0, "paid", 3, ts),
    ]
    return spark.createDataFrame(rows, ORDER_DELIVERIES)


def _brute_force_replay(target, deliveries):
    """Apply the batches one by one in plain Python."""
    current = list(target)
    for b in sorted({r[5] for r in deliveries}):
        dated = [r[2] for r in current if r[2] is not None]
        mark = max(dated) if dated else None
        taken = []
        for r in deliveries:
            if r[5] != b:
                continue
            d = dt.date.fromisoformat(r[2]) if r[2] else None
            if mark is None or (d is not None and d > mark):
                taken.append((r[0], r[1], d, r[3], r[4].lower() if r[4] else None))
        keys = {r[0] for r in taken if r[0] is not None}
        current = [r for r in current if r[0] is None or r[0] not in keys] + taken
    return current


def test_replay_matches_brute_force_and_resumes(spark, warehouse):
    target = spark.createDataFrame(TARGET, ORDERS)
    deliveries = _batches(spark)
    expected = canon(_brute_force_replay(TARGET, [tuple(r) for r in deliveries.collect()]))
    warehouse.write_table(target, *jobs.FCT_ORDERS, note="build")
    # Stop after the first batch, then run again: the job resumes at batch 2.
    jobs.replay_deliveries(warehouse, deliveries.where(F.col("batch_id") == 1))
    result = jobs.replay_deliveries(warehouse, deliveries)
    assert canon(spark_rows(result)) == expected
    notes = [r["note"] for r in warehouse.history(*jobs.FCT_ORDERS).collect()]
    assert notes == ["build", "replay batch 1", "replay batch 2", "replay batch 3"]
    # A further run applies nothing new.
    again = jobs.replay_deliveries(warehouse, deliveries)
    assert canon(spark_rows(again)) == expected


def test_replay_stores_rows_that_no_batch_replaces_once(spark, warehouse):
    target = spark.createDataFrame(TARGET, ORDERS)
    deliveries = _batches(spark)
    warehouse.write_table(target, *jobs.FCT_ORDERS, note="build")
    jobs.replay_deliveries(warehouse, deliveries)
    versions = [r for r in warehouse.history(*jobs.FCT_ORDERS).collect() if r["note"] != "build"]
    assert len({r["shared"] for r in versions}) == 1
    settled = canon(spark_rows(spark.read.parquet(versions[0]["shared"])))
    touched = {r["order_id"] for r in deliveries.collect()} - {None}
    assert settled and all(r in settled for r in canon(TARGET) if r[0] not in touched)
    for i, r in enumerate(versions, 1):  # every version is complete
        whole = canon(_brute_force_replay(TARGET, [tuple(d) for d in deliveries.where(f"batch_id <= {i}").collect()]))
        assert canon(spark_rows(spark.read.parquet(r["path"], r["shared"]))) == whole
        assert not any(row in settled for row in canon(spark_rows(spark.read.parquet(r["path"]))))
    # The catalog shows both folders, and a later version in one folder takes their place.
    assert canon(spark_rows(spark.table("analytics.fct_orders"))) == whole
    warehouse.write_table(target, *jobs.FCT_ORDERS, note="build")
    assert canon(spark_rows(spark.table("analytics.fct_orders"))) == canon(TARGET)


def test_incremental_load_does_not_shuffle_the_fact(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = incremental.apply_incremental(spark.createDataFrame(TARGET, ORDERS), spark.createDataFrame(SOURCE, ORDERS))
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_incremental_job_is_idempotent_and_versioned(spark, warehouse):
    warehouse.write_table(spark.createDataFrame(TARGET, ORDERS), *jobs.FCT_ORDERS, note="build")
    source = spark.createDataFrame(SOURCE, ORDERS)
    first = canon(spark_rows(jobs.incremental_fct_orders(warehouse, source)))
    second = canon(spark_rows(jobs.incremental_fct_orders(warehouse, source)))
    assert first == second
    assert warehouse.history(*jobs.FCT_ORDERS).count() == 3


def test_missed_rows_keep_only_delivered_keys_in_memory(spark):
    rows = incremental.missed_rows(_batches(spark), spark.createDataFrame(TARGET, ORDERS))
    assert "LeftSemi, BuildRight" in rows._jdf.queryExecution().executedPlan().toString()


def test_incremental_load_with_many_replaced_keys(spark, monkeypatch):
    target, source = spark.createDataFrame(TARGET, ORDERS), spark.createDataFrame(SOURCE, ORDERS)
    want = canon(spark_rows(incremental.apply_incremental(target, source)))
    monkeypatch.setattr(skew, "RARE_KEY_BYTES", 0)
    assert canon(spark_rows(incremental.apply_incremental(target, source))) == want


def test_merge_by_key_shuffles_only_rows_that_may_be_replaced(spark):
    target = spark.range(20_000).selectExpr("concat('O', id) AS order_id", "id AS v")
    batch = spark.createDataFrame([("O7", -1), ("N1", -2)], "order_id string, v long")
    possible, _ = skew.split_by_possible_key(target, "order_id", batch)
    assert possible.count() < 10
    merged = incremental.replace_by_key(target, batch)
    assert merged.count() == 20_001 and merged.where("order_id = 'O7'").first()["v"] == -1


def test_missed_rows_look_only_for_possible_keys(spark):
    deliveries = spark.range(1).selectExpr("'O1' AS order_id", "'2020-01-01' AS order_date")
    plan = incremental.missed_rows(deliveries, spark.createDataFrame(TARGET, ORDERS))._jdf.queryExecution().optimizedPlan().toString()
    assert "__bits" in plan


def test_replaced_orders_are_looked_up_once(spark, tmp_path):
    spark.createDataFrame(TARGET, ORDERS).write.parquet(f"{tmp_path}/fact")
    target = spark.read.parquet(f"{tmp_path}/fact")
    loaded = incremental.apply_incremental(target, spark.createDataFrame(SOURCE, ORDERS))
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    keys_only = [line for line in plan.splitlines() if "FileScan parquet" in line and "ReadSchema: struct<order_id:string>" in line]
    assert not keys_only
