"""The warehouse of valid rows, against plain Python over both extracts."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from quayside import apps
from quayside.operators import validity
from quayside.operators.quality import ACCEPTED_STATUSES
from quayside.plans import jobs
from quayside.sources.extracts import read_named_extract
from quayside.sources.schemas import RAW_CUSTOMERS, RAW_ORDERS
from tests.helpers import canon, spark_rows


def _judged(customers, orders):
    """(valid customers, valid orders, quarantined customers, quarantined orders), by dictionaries."""
    versions, sent = defaultdict(set), defaultdict(set)
    for c in customers:
        versions[c[0]].add(c)
    for o in orders:
        sent[o[0]].add(o)
    good, bad = set(), Counter()
    for c in customers:
        why = ["customer_id_null"] if c[0] is None else ["customer_id_conflict"] * (len(versions[c[0]]) > 1)
        good.add(c) if not why else bad.update([(*c, tuple(why))])
    keys = {c[0] for c in good}
    good_orders, bad_orders = set(), Counter()
    for o in orders:
        why = [
            *["customer_id_null"] * (o[1] is None),
            *["customer_not_valid"] * (o[1] is not None and o[1] not in keys),
            *["order_id_conflict"] * (o[0] is not None and len(sent[o[0]]) > 1),
            *["order_id_null"] * (o[0] is None),
            *["status_not_accepted"] * (o[4] is not None and o[4] not in ACCEPTED_STATUSES),
        ]
        good_orders.add(o) if not why else bad_orders.update([(*o, tuple(why))])
    return good, good_orders, bad, bad_orders


def test_valid_and_quarantined_rows(spark, folder):
    report = apps.refresh_warehouse_from_valid_rows(spark, folder)
    wh = apps._warehouse(spark)
    customers = spark_rows(read_named_extract(spark, folder, "raw_customers"))
    orders = spark_rows(read_named_extract(spark, folder, "raw_orders"))
    good, good_orders, bad, bad_orders = _judged(customers, orders)
    assert canon(spark_rows(wh.read(*jobs.RAW_CUSTOMERS_TABLE))) == canon(good)
    assert canon(spark_rows(wh.read(*jobs.RAW_ORDERS_TABLE))) == canon(good_orders)
    assert canon(spark_rows(wh.read(*jobs.QUARANTINED_CUSTOMERS))) == canon(bad.elements())
    assert canon(spark_rows(wh.read(*jobs.QUARANTINED_ORDERS))) == canon(bad_orders.elements())

    revenue = defaultdict(list)
    for o in good_orders:
        if o[4] in ("paid", "shipped"):
            revenue[o[1]].append(o)
    rows = {r["customer_id"]: r for r in report.collect()}
    assert len(rows) == report.count() and rows.keys() == {c[0] for c in good}
    for key, row in rows.items():
        days = [o[2] for o in revenue[key] if o[2] is not None]
        assert row["nb_orders"] == len(revenue[key])
        assert row["total_revenue"] == pytest.approx(sum(o[3] or 0 for o in revenue[key]))
        assert str(row["first_order_date"]) == min(days, default="None")
        assert str(row["last_order_date"]) == max(days, default="None")

    totals = "sum(nb_orders) AS n", "round(coalesce(sum(total_revenue), 0), 2) AS revenue"
    assert report.selectExpr(*totals).first() == wh.read(*jobs.RPT_DAILY_REVENUE).selectExpr(*totals).first()
    assert all(r["passed"] for r in jobs.run_warehouse_checks(wh).collect())


def test_empty_extracts_give_empty_tables(spark, warehouse):
    none = spark.createDataFrame([], RAW_CUSTOMERS), spark.createDataFrame([], RAW_ORDERS)
    assert jobs.refresh_from_valid_rows(warehouse, *none).count() == 0
    assert warehouse.read(*jobs.QUARANTINED_ORDERS).count() == 0


def test_many_copies_of_one_order(spark):
    """A third of all rows may share a key, as copies or as versions."""
    # Orders made up for the test.
    orders = [(f"O{i}", "C1", "2024-01-02", 1.0, "paid") for i in range(200)]
    orders += [("O1", "C1", "2024-01-02", 1.0, "paid")] * 100 + [("O2", "C1", "2024-01-02", float(i), "paid") for i in range(100)]
    customers = spark.createDataFrame([("C1", "A", "B", None, None, None)], RAW_CUSTOMERS)
    faults = validity.order_faults(spark.createDataFrame(orders, RAW_ORDERS), customers)
    reasons = Counter(tuple(r["reasons"]) for r in validity.without_copies(faults).collect())
    assert reasons == {(): 199, ("order_id_conflict",): 101}
