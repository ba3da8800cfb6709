"""Approximate statistics stay within their stated error of exact brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

from quayside.operators import marts, sketches, staging
from quayside.sources.extracts import read_named_extract
from tests.conftest import data_dir


def _revenue_rows(spark, name="sf0.01"):
    fct = marts.fct_orders(staging.stg_orders(read_named_extract(spark, data_dir(name), "raw_orders")))
    return fct, [tuple(r) for r in marts.revenue_orders(fct).collect()]


def test_distinct_customers_per_day(spark):
    fct, rows = _revenue_rows(spark)
    exact = defaultdict(set)
    for _, cust, day, _, _ in rows:
        if day is not None and cust is not None:
            exact[day].add(cust)
    got = {r[0]: r[1] for r in sketches.approx_distinct_customers_by_day(fct).collect()}
    days = {r[2] for r in rows if r[2] is not None}
    assert set(got) == days
    for day, est in got.items():
        n = len(exact[day])
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n)


def test_amount_quantiles_per_day(spark):
    fct, rows = _revenue_rows(spark)
    amounts = defaultdict(list)
    for _, _, day, amount, _ in rows:
        if day is not None and amount is not None:
            amounts[day].append(amount)
    for r in sketches.approx_amount_quantiles_by_day(fct).collect():
        values = sorted(amounts[r["order_date"]])
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks, "estimate must be an amount of that day"
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1


def test_frequent_customers(spark):
    fct, rows = _revenue_rows(spark)
    counts = defaultdict(int)
    for _, cust, *_ in rows:
        if cust is not None:
            counts[cust] += 1
    total = sum(counts.values())
    got = {r[0]: r[1] for r in sketches.frequent_customers(fct).collect()}
    for cust, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert abs(got[cust] - share) <= 0.005
        if share < 0.005:
            assert cust not in got
