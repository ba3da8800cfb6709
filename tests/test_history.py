"""Customer history and what is built on it, against plain Python over all rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from quayside import apps
from quayside.operators import history, marts, staging
from quayside.plans import jobs
from quayside.sources.extracts import SchemaMismatch, extract_path, read_named_extract, stream_extract
from quayside.sources.schemas import RAW_ORDERS
from quayside.streaming import jobs as streams
from tests.conftest import data_dir
from tests.helpers import canon, spark_rows


def _low(row):
    return tuple((v is not None, v) if v is not None else (False,) for v in row)


def _versions(spark, folder):
    """Versions per customer: (state, valid_from, valid_to)."""
    first = marts.dim_customers(staging.stg_customers(read_named_extract(spark, folder, "raw_customers"))).collect()
    later = read_named_extract(spark, folder, "customer_deliveries")
    later = staging.stg_customers(later, keep=["extracted_at"]).select(*marts.DIM_CUSTOMER_COLUMNS, "extracted_at").collect()
    states = defaultdict(dict)
    for row, at in [(tuple(r), None) for r in first] + [(tuple(r)[:-1], r["extracted_at"]) for r in later]:
        if row[0] is not None:
            old = states[row[0]].get(at)
            states[row[0]][at] = row[1:] if old is None else max(old, row[1:], key=_low)
    out = {}
    for customer, by_time in states.items():
        kept = []
        for at in sorted(by_time, key=lambda t: t or dt.datetime.min):
            if not kept or kept[-1][0] != by_time[at]:
                kept.append((by_time[at], at))
        out[customer] = [(s, a, kept[i + 1][1] if i + 1 < len(kept) else None) for i, (s, a) in enumerate(kept)]
    return out


def test_history_equals_a_walk_over_all_states(spark, folder):
    want = {(c, *s, a, b, b is None) for c, versions in _versions(spark, folder).items() for s, a, b in versions}
    got = [tuple(r) for r in apps.build_customer_history(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_revenue_follows_the_country_at_the_time_of_the_order(spark, folder):
    got = {r["country"]: (r["nb_orders"], r["total_revenue"]) for r in apps.revenue_by_country_at_order(spark, folder).collect()}
    versions, want = _versions(spark, folder), defaultdict(list)
    fact = apps._warehouse(spark).read(*jobs.FCT_ORDERS).where("status IN ('paid', 'shipped')").collect()
    for order in fact:
        valid = [
            s for s, a, _ in versions.get(order["customer_id"], ())
            if order["order_date"] is not None and (a is None or a.date() <= order["order_date"])
        ]
        want[valid[-1][2] if valid else None].append(order["amount"])
    assert {c: n for c, (n, _) in got.items()} == {c: len(v) for c, v in want.items()}
    for country, amounts in want.items():
        assert got[country][1] == pytest.approx(sum(a for a in amounts if a is not None))


def test_late_arrivals_equal_a_walk_over_the_log(spark, folder):
    rows = read_named_extract(spark, folder, "delivery_arrivals").collect()
    latest, want = 0, defaultdict(lambda: [0, 0, 0])
    for r in sorted(rows, key=lambda r: r["arrival_no"]):
        behind = max(latest - r["batch_id"], 0)
        n = want[r["batch_id"]]
        n[:] = n[0] + 1, n[1] + (behind > 0), max(n[2], behind)
        latest = max(latest, r["batch_id"])
    got = {r[0]: list(r)[1:] for r in apps.delivery_arrival_order(spark, folder).collect()}
    assert got == dict(want)


def test_every_part_file_is_checked_and_streamed(spark, warehouse, tmp_path):
    orders = read_named_extract(spark, data_dir("sf0.001"), "raw_orders")
    path = extract_path(str(tmp_path), "raw_orders")
    orders.repartition(3).write.parquet(path)
    assert read_named_extract(spark, str(tmp_path), "raw_orders").count() == orders.count()
    got = streams.stream_daily_revenue(warehouse, stream_extract(spark, path, RAW_ORDERS), "parts")
    assert canon(spark_rows(got)) == canon(spark_rows(marts.rpt_daily_revenue(staging.stg_orders(orders))))
    for wrong in (orders.drop("status"), orders.withColumnRenamed("amount", "total"), orders.withColumn("more", orders.status)):
        other = extract_path(str(tmp_path / f"with-{'-'.join(wrong.columns)}"), "raw_orders")
        orders.limit(10).write.parquet(other)
        wrong.limit(10).write.mode("append").parquet(other)
        with pytest.raises(SchemaMismatch):
            read_named_extract(spark, other.rpartition("/")[0], "raw_orders")


def test_restarted_upsert_stream_keeps_orders_added_meanwhile(spark, warehouse):
    folder = data_dir("sf0.001")
    fact = marts.fct_orders(staging.stg_orders(read_named_extract(spark, folder, "raw_orders")))
    warehouse.write_table(fact, *jobs.FCT_ORDERS)

    def run():
        from quayside.sources.schemas import ORDER_DELIVERIES

        stream = stream_extract(spark, extract_path(folder, "order_deliveries"), ORDER_DELIVERIES)
        return streams.stream_upsert_fct_orders(warehouse, stream, "upsert")

    before = run().count()
    new = fact.limit(1).selectExpr("'N1' AS order_id", "customer_id", "order_date", "amount", "status")
    warehouse.write_table(fact.unionByName(new), *jobs.FCT_ORDERS)
    after = run()
    assert after.count() == before + 1 and after.where("order_id = 'N1'").count() == 1


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bad_dates_and_amounts_fail_whatever_the_session_setting(spark, ansi):
    from quayside.functions.numeric import exact_sum

    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for day, amount in (("2024-02-30", "1"), ("2024-02-03", "NaN"), ("2024-02-03", "Infinity")):
            rows = spark.sql(f"SELECT 'O1' order_id, 'C1' customer_id, '{day}' order_date, double('{amount}') amount, 'paid' status")
            with pytest.raises(Exception, match="not ISO|not finite"):
                staging.stg_orders(rows).groupBy("order_date").agg(exact_sum("amount")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_history_is_built_with_one_shuffle(spark, folder):
    customers = read_named_extract(spark, folder, "raw_customers")
    later = read_named_extract(spark, folder, "customer_deliveries")
    plan = history.customer_history(customers, later)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1
