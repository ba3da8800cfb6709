"""The skew-safe key join gives the same rows as a plain join, whatever the hot keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from quayside.operators import skew
from quayside.operators.skew import (
    attach_by_key,
    computed_once,
    held_keys,
    hot_keys,
    key_counts,
    split_by_possible_key,
    with_key_match,
    with_rare_key_flag,
)
from tests.helpers import canon, spark_rows


def _rows(spark):
    # One key holds most rows, NULL keys are common, some keys have no per-key row.
    data = [("hot", i) for i in range(300)] + [(None, i) for i in range(100)]
    data += [(f"k{i % 37}", i) for i in range(200)] + [("orphan", 1), ("orphan", 1)]
    return spark.createDataFrame(data, "key string, v int")


def test_attach_matches_plain_left_join(spark):
    rows = _rows(spark)
    per_key = spark.createDataFrame([("hot", 1.5)] + [(f"k{i}", float(i)) for i in range(30)], "key string, x double")
    got = attach_by_key(rows, "key", per_key, max_hot_keys=4)
    want = rows.join(per_key, "key", "left").select("key", "v", "x")
    assert canon(spark_rows(got.select("key", "v", "x"))) == canon(spark_rows(want))


def test_hot_keys_are_bounded(spark):
    counts = key_counts(_rows(spark), "key")
    hot = [r["key"] for r in hot_keys(counts, "key", "n", 4).collect()]
    assert hot == ["hot"]
    assert len(hot_keys(counts, "key", "n", 1000).collect()) <= 1000


def test_hot_rows_are_joined_map_side(spark):
    rows = _rows(spark)
    keys = spark.createDataFrame([("hot",), ("k1",)], "key string")
    flagged = with_key_match(rows, "key", keys, "found", max_hot_keys=4)
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    got = {(r["key"], r["found"]) for r in flagged.collect()}
    assert ("hot", True) in got and ("k1", True) in got and ("k2", False) in got
    assert ("orphan", False) in got and (None, None) in got
    assert flagged.count() == rows.count()


def test_hot_orphan_key_is_flagged(spark):
    rows = spark.createDataFrame([("ghost", i) for i in range(50)] + [("k", 1)], "key string, v int")
    flagged = with_key_match(rows, "key", spark.createDataFrame([("k",)], "key string"), "found", max_hot_keys=2)
    assert flagged.where(~F.col("found")).count() == 50


def test_rare_keys_reach_the_rows_without_a_shuffle_or_by_the_join(spark, monkeypatch):
    rows = _rows(spark)
    rare = spark.createDataFrame([("hot",), ("orphan",), ("absent",), (None,)], "key string")
    want = canon([(*r, r["key"] in ("hot", "orphan")) for r in rows.collect()])
    sent = with_rare_key_flag(rows, "key", rare, "rare")
    assert canon(spark_rows(sent)) == want
    plan = sent._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    monkeypatch.setattr(skew, "RARE_KEY_BYTES", 0)
    assert canon(spark_rows(with_rare_key_flag(rows, "key", rare, "rare"))) == want


def test_checks_with_a_third_of_rows_copied_and_a_third_null(spark):
    from quayside.operators import quality
    from quayside.sources.schemas import RAW_CUSTOMERS, RAW_ORDERS

    # Made-up rows: one order row copied 300 times, 300 rows without customer, 300 normal.
    copied = [("O1", "C1", "2024-01-01", 1.0, "paid")] * 300
    nulls = [(f"N{i}", None, "2024-01-01", 1.0, "paid") for i in range(300)]
    normal = [(f"O{i + 2}", f"C{i % 50}", "2024-01-02", 2.0, "shipped") for i in range(300)]
    orders = spark.createDataFrame(copied + nulls + normal, RAW_ORDERS)
    customers = spark.createDataFrame([(f"C{i}", "A", "B", None, "FR", None) for i in range(1, 40)], RAW_CUSTOMERS)
    orphans = quality.check_relationships(orders, "customer_id", customers, "customer_id")
    want = [r for r in normal if r[1] not in {f"C{i}" for i in range(1, 40)}]
    assert orphans.count() == len(want)
    reasons = quality.order_reasons(orders, customers)
    counted = {tuple(r["reasons"]): r["n"] for r in reasons.groupBy("reasons").agg(F.count("*").alias("n")).collect()}
    assert counted[("order_id_repeated",)] == 300
    assert counted[("customer_id_null",)] == 300
    assert counted[("customer_id_orphan",)] == len(want)
    assert counted[()] == 300 - len(want)


def test_held_keys_keep_only_the_wanted_keys_in_memory(spark):
    table = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("c",)], "k string")
    wanted = spark.createDataFrame([("a",), ("c",), ("z",), (None,)], "k string")
    held = held_keys(table, wanted, "k")
    assert sorted(r["k"] for r in held.collect()) == ["a", "c"]
    plan = held._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "LeftSemi, BuildRight" in plan


def test_rows_of_other_keys_are_set_apart_without_a_shuffle(spark, monkeypatch):
    rows = _rows(spark)
    keys = spark.createDataFrame([("hot",), ("hot",), ("k3",), ("absent",), (None,)], "key string")
    possible, others = split_by_possible_key(rows, "key", keys)
    assert canon(spark_rows(possible)) == canon([tuple(r) for r in rows.collect() if r["key"] in ("hot", "k3")])
    assert canon(spark_rows(possible.unionByName(others))) == canon(spark_rows(rows))
    # Only the keys are dealt by hash, to join their bits.
    assert others._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1
    # With one slot most keys share a bit with another: none of the wanted may get lost.
    monkeypatch.setattr(skew, "KEY_SLOTS", 1)
    possible, others = split_by_possible_key(rows, "key", keys)
    assert possible.where("key IN ('hot', 'k3')").count() == rows.where("key IN ('hot', 'k3')").count()
    assert canon(spark_rows(possible.unionByName(others))) == canon(spark_rows(rows))


def test_keys_computed_once_do_not_read_their_source_again(spark):
    repeated = computed_once(key_counts(_rows(spark), "key").where("n > 1"))
    plan = repeated._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
    assert repeated.where("key = 'orphan'").first()["n"] == 2
