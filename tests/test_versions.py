"""The fact after every delivery, against a dictionary that applies one delivery after another."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from quayside import apps
from quayside.operators.quality import ACCEPTED_STATUSES
from quayside.sources.extracts import read_named_extract
from tests.helpers import canon, norm, spark_rows


def _rank(record):
    return tuple((v is not None, v) if v is not None else (False,) for v in record)


@pytest.fixture()
def states(spark, folder):
    """[(batch_id, all rows of the fact)], the first one before any delivery."""
    fact = defaultdict(list)
    for r in spark_rows(apps._fct(spark, folder)):
        fact[r[0]].append(r)
    best, batches = {}, defaultdict(list)
    for r in apps._typed_deliveries(spark, folder).collect():
        batches[r["batch_id"]].append(r)
    out = [(None, [r for rows in fact.values() for r in rows])]
    for batch in sorted(batches):
        for r in batches[batch]:
            record = (r["extracted_at"], *[r[c] for c in ("customer_id", "order_date", "amount", "status")])
            key = r["order_id"]
            if key is not None and (key not in best or _rank(record) > _rank(best[key])):
                best[key] = record
                fact[key] = [(key, *record[1:])]
        out.append((batch, [r for rows in fact.values() for r in rows]))
    return out


def _revenue(rows):
    days = defaultdict(list)
    for r in rows:
        if r[4] in ("paid", "shipped"):
            days[r[2]].append(r[3])
    return days


def test_daily_reports(spark, folder, states):
    want = {}
    for batch, rows in states:
        for day, amounts in _revenue(rows).items():
            known = [a for a in amounts if a is not None]
            want[batch, day] = len(amounts), round(sum(known), 2) if known else None
    got = apps.daily_revenue_after_each_delivery(spark, folder).collect()
    assert len(got) == len(want)
    assert {(r[0], r[1]): (r[2], None if r[3] is None else round(r[3], 2)) for r in got} == want


def test_order_checks(spark, folder, states):
    customers = {r[0] for t in ("raw_customers", "customer_deliveries") for r in read_named_extract(spark, folder, t).select("customer_id").collect()}
    want, before = {}, {}
    for batch, rows in states:
        keys = Counter(r[0] for r in rows if r[0] is not None)
        now = {
            ("unique", "order_id"): sum(n > 1 for n in keys.values()),
            ("not_null", "order_id"): sum(r[0] is None for r in rows),
            ("not_null", "customer_id"): sum(r[1] is None for r in rows),
            ("relationships", "customer_id"): sum(r[1] is not None and r[1] not in customers for r in rows),
            ("accepted_values", "status"): len({r[4] for r in rows} - {None, *ACCEPTED_STATUSES}),
        }
        want |= {(batch, *c): (n, None if batch is None else n - before[c]) for c, n in now.items()}
        before = now
    got = apps.order_checks_after_each_delivery(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


def test_changes_turn_the_first_fact_into_the_last(spark, folder, states):
    changes = spark_rows(apps.export_fact_changes(spark, folder))
    old, new = Counter(tuple(map(norm, r)) for r in states[0][1]), Counter(tuple(map(norm, r)) for r in states[-1][1])
    parts = {c: Counter(tuple(map(norm, r[:5])) for r in changes if r[5] == c) for c in ("delete", "insert")}
    assert parts["delete"] == old - new and parts["insert"] == new - old


def test_reasons_of_revenue_changes(spark, folder, states):
    def by_order(rows):
        sums = defaultdict(float)
        for r in rows:
            if r[4] in ("paid", "shipped"):
                sums[r[0], r[2]] += r[3] or 0
        return sums

    (_, first), (_, last) = states[0], states[-1]
    old, new, known = by_order(first), by_order(last), {r[0] for r in first}
    want = defaultdict(lambda: [0.0] * 6)
    for key, day in old.keys() | new.keys():
        change = new.get((key, day), 0) - old.get((key, day), 0)
        place = 1 if key not in known else 2 if (key, day) not in old else 3 if (key, day) not in new else 4
        want[day][place] += change
        want[day][0] += old.get((key, day), 0)
        want[day][5] += new.get((key, day), 0)
    got = {r[0]: list(r)[1:] for r in apps.explain_daily_revenue_changes(spark, folder).collect()}
    assert got.keys() == want.keys()
    for day, values in got.items():
        assert values == pytest.approx(want[day], abs=0.011)
        assert values[5] == pytest.approx(sum(values[:5]), abs=0.05)


def test_a_row_per_report_even_without_changes(spark, folder):
    rows = apps.daily_revenue_after_each_delivery(spark, folder)
    assert canon(spark_rows(rows.select("batch_id").distinct())) == canon(
        [(None,), *spark_rows(read_named_extract(spark, folder, "order_deliveries").select("batch_id").distinct())]
    )
