"""Small hand-written inputs with padded text, NULLs, orphans and repeated keys.

All names, emails and keys below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.operators import marts, quality, reports, staging
from quayside.sources.schemas import RAW_CUSTOMERS, RAW_ORDERS
from tests.helpers import canon, spark_rows

D = dt.date

CUSTOMERS = [
    ("C00001", "  Ada ", "Moreau ", "Ada.Moreau@Example.COM", "fr", D(2023, 1, 10)),
    ("C00002", "Ben", None, " BEN@example.com", "GB", D(2023, 6, 1)),
    ("C00003", " Chloé", "O'Neil", "chloe.oneil@example.com", "ch", D(2024, 2, 29)),
    ("C00004", None, None, None, None, D(2024, 3, 1)),
    ("C00005", "Eli\t", "Roth", "eli.roth@example.com", " de", D(2024, 4, 1)),
]

ORDERS = [
    ("O000001", "C00001", "2024-03-01", 100.10, "paid"),
    ("O000002", "C00001", "2024-03-03", 50.20, "SHIPPED"),
    ("O000003", "C00001", "2024-03-04", 999.00, "refunded"),
    ("O000004", "C00002", "2024-03-01", 150.30, "paid"),
    ("O000005", "C00003", "2024-03-02", 20.00, " paid"),
    ("O000006", "C00003", "2024-03-02", 30.00, "cancelled"),
    ("O000007", "C00005", "2024-03-02", None, "paid"),
    ("O000008", "C09999", "2024-03-03", 5.00, "paid"),
    ("O000009", "C09999", "2024-03-05", -40.00, "shipped"),
    ("O000010", None, "2024-03-01", 7.00, "paid"),
    ("O000010", "C00002", "2024-03-05", 8.00, None),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(CUSTOMERS, RAW_CUSTOMERS), spark.createDataFrame(ORDERS, RAW_ORDERS)


@pytest.fixture()
def models(raw):
    c, o = raw
    stg_c, stg_o = staging.stg_customers(c), staging.stg_orders(o)
    dim, fct = marts.dim_customers(stg_c), marts.fct_orders(stg_o)
    return {
        "raw_customers": c,
        "raw_orders": o,
        "stg_customers": stg_c,
        "stg_orders": stg_o,
        "dim_customers": dim,
        "fct_orders": fct,
        "rpt_daily_revenue": marts.rpt_daily_revenue(fct),
    }


def test_customer_revenue_report(models):
    report = marts.rpt_customer_revenue(models["dim_customers"], models["fct_orders"])
    got = spark_rows(reports.top_customers(report, 10))
    assert got == [
        ("C00001", "Ada Moreau", "FR", 2, 150.30, D(2024, 3, 1), D(2024, 3, 3)),
        ("C00002", "Ben ", "GB", 1, 150.30, D(2024, 3, 1), D(2024, 3, 1)),
        ("C00003", "Chloé O'Neil", "CH", 0, 0.0, None, None),
        ("C00004", " ", None, 0, 0.0, None, None),
        ("C00005", "Eli\t Roth", " DE", 1, 0.0, D(2024, 3, 2), D(2024, 3, 2)),
    ]


def test_daily_revenue_report(models):
    got = canon(spark_rows(models["rpt_daily_revenue"]))
    assert got == canon(
        [(D(2024, 3, 1), 3, 257.40), (D(2024, 3, 2), 1, None), (D(2024, 3, 3), 2, 55.20), (D(2024, 3, 5), 1, -40.00)]
    )


def test_eu_flag_and_email_cleaning(raw):
    c, _ = raw
    flagged = staging.flag_eu_customers(staging.stg_customers(c)).orderBy("customer_id")
    assert [r["is_eu"] for r in flagged.collect()] == [True, False, True, None, False]
    emails = {r["customer_id"]: r["email"] for r in staging.stg_customers(c).collect()}
    clean = {r["customer_id"]: r["email"] for r in staging.clean_text_customers(c).collect()}
    assert emails["C00002"] == " ben@example.com"
    assert clean["C00002"] == "ben@example.com"


def test_clean_text_columns_on_any_table(raw):
    c, _ = raw
    cleaned = staging.clean_text_columns(c, ["first_name", "email"]).orderBy("customer_id").collect()
    assert [r["first_name"] for r in cleaned] == ["ada", "ben", "chloé", None, "eli\t"]
    assert cleaned[1]["email"] == "ben@example.com"
    assert cleaned[0]["last_name"] == "Moreau "


def test_clean_text_is_idempotent(raw):
    c, _ = raw
    once = staging.clean_text_customers(c)
    twice = staging.clean_text_customers(once.drop("full_name"))
    assert canon(spark_rows(once)) == canon(spark_rows(twice))


def test_violation_queries(models):
    o, c = models["raw_orders"], models["raw_customers"]
    assert spark_rows(quality.check_unique(o, "order_id")) == [("O000010", 2)]
    assert len(spark_rows(quality.check_not_null(o, "customer_id"))) == 1
    assert canon(spark_rows(quality.check_accepted_values(o, "status", quality.ACCEPTED_STATUSES))) == canon(
        [("SHIPPED", 1), (" paid", 1)]
    )
    orphans = spark_rows(quality.check_relationships(o, "customer_id", c, "customer_id"))
    assert sorted(r[0] for r in orphans) == ["O000008", "O000009"]
    daily = models["rpt_daily_revenue"]
    assert [r[0] for r in spark_rows(quality.check_not_null(daily, "total_revenue"))] == [D(2024, 3, 2)]
    assert [r[0] for r in spark_rows(quality.check_rule(daily, F.col("total_revenue") < 0))] == [D(2024, 3, 5)]


def test_declared_suite_counts(models):
    summary = quality.run_checks(models, quality.DECLARED_CHECKS)
    rows = summary.collect()
    assert len(rows) == 17
    failed = [(r["check"], r["table_name"]) for r in rows if not r["passed"]]
    kinds = sorted(k for k, _ in failed)
    assert kinds.count("unique") == 3
    assert kinds.count("not_null") == 2
    assert kinds.count("relationships") == 2
    assert kinds.count("accepted_values") == 1
    assert len(failed) == 8


def test_checks_of_a_column_share_one_scan(spark, tmp_path):
    rows = [("a", "x"), ("a", None), (None, "y"), (None, None), (None, "y"), ("b", "z")]
    spark.createDataFrame(rows, "k string, parent string").write.parquet(f"{tmp_path}/t")
    tables = {"t": spark.read.parquet(f"{tmp_path}/t"), "p": spark.createDataFrame([("x",), (None,)], "id string")}
    checks = [
        quality.not_null("t", "k"),
        quality.unique("t", "k"),
        quality.not_null("t", "parent"),
        quality.relationships("t", "parent", "p", "id"),
    ]

    def failures(tables, checks):
        return [r["failures"] for r in quality.run_checks(tables, checks).collect()]

    assert failures(tables, checks) == [3, 1, 2, 3]
    assert failures(tables, [checks[0], *checks]) == [3, 3, 1, 2, 3]
    assert failures(tables, checks[::2]) == [3, 2]
    assert failures({**tables, "t": tables["t"].limit(0)}, checks) == [0, 0, 0, 0]
    plan = quality.check_results(tables, checks)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2  # one for each column


def test_checks_raise_with_summary(models):
    with pytest.raises(quality.ChecksFailed) as err:
        quality.run_checks(models, quality.DECLARED_CHECKS, raise_on_failure=True)
    assert err.value.summary.count() == 17
    assert len(err.value.failed) == 8


def test_quarantine_reasons(models):
    validated = quality.order_reasons(models["raw_orders"], models["raw_customers"])
    clean, bad = quality.split_quarantine(validated)
    assert clean.count() + bad.count() == len(ORDERS)
    reasons = {(r["order_id"], r["customer_id"]): r["reasons"] for r in bad.collect()}
    assert reasons[("O000010", None)] == ["customer_id_null", "order_id_repeated"]
    assert reasons[("O000010", "C00002")] == ["order_id_repeated"]
    assert reasons[("O000008", "C09999")] == ["customer_id_orphan"]
    assert reasons[("O000002", "C00001")] == ["status_not_accepted"]


def test_customer_key_conflicts(spark):
    rows = CUSTOMERS + [CUSTOMERS[0], ("C00002", "Ben", None, "other@example.com", "GB", D(2023, 6, 1))]
    rows += [(None, "x", "y", None, None, None), (None, "x", "z", None, None, None)]
    got = spark_rows(quality.customer_key_conflicts(spark.createDataFrame(rows, RAW_CUSTOMERS)))
    assert got == [("C00002", 2, 2)]


def test_invalid_iso_date_fails_the_job(spark):
    bad = spark.createDataFrame([("O1", "C1", "2024-3-5", 1.0, "paid")], RAW_ORDERS)
    with pytest.raises(Exception):
        staging.stg_orders(bad).collect()


def test_non_finite_amount_is_refused(spark):
    rows = [("O1", "C1", "2024-03-05", float("nan"), "paid")]
    fct = staging.stg_orders(spark.createDataFrame(rows, RAW_ORDERS))
    with pytest.raises(Exception):
        marts.rpt_daily_revenue(fct).collect()


def test_empty_inputs(spark):
    c, o = spark.createDataFrame([], RAW_CUSTOMERS), spark.createDataFrame([], RAW_ORDERS)
    dim, fct = marts.dim_customers(staging.stg_customers(c)), marts.fct_orders(staging.stg_orders(o))
    assert marts.rpt_customer_revenue(dim, fct).count() == 0
    assert marts.rpt_daily_revenue(fct).count() == 0
    recon = reports.revenue_reconciliation(dim, fct, marts.rpt_customer_revenue(dim, fct), marts.rpt_daily_revenue(fct))
    assert spark_rows(recon) == [(0.0, 0.0, 0.0, 0.0)]


def test_keys_wider_than_the_padding(spark):
    rows = [("C1200345", "A", "B", "a@b.c", "FR", D(2024, 1, 1)), ("C00042", "C", "D", "c@d.e", "DE", D(2024, 1, 1))]
    orders = [("O1", "C1200345", "2024-01-02", 10.0, "paid"), ("O2", "c00042", "2024-01-02", 5.0, "paid"),
              ("O3", "C00042 ", "2024-01-02", 5.0, "paid")]
    c, o = spark.createDataFrame(rows, RAW_CUSTOMERS), spark.createDataFrame(orders, RAW_ORDERS)
    report = marts.rpt_customer_revenue(marts.dim_customers(staging.stg_customers(c)), marts.fct_orders(staging.stg_orders(o)))
    got = {r["customer_id"]: r["nb_orders"] for r in report.collect()}
    assert got == {"C1200345": 1, "C00042": 0}
    orphans = quality.check_relationships(o, "customer_id", c, "customer_id")
    assert sorted(r["order_id"] for r in orphans.collect()) == ["O2", "O3"]


def test_every_listed_space_is_trimmed_but_tabs_and_newlines_stay(spark):
    from quayside.functions.text import UNICODE_SPACES, trim_spaces

    rows = [(f"{ch}x{ch}",) for ch in UNICODE_SPACES] + [("\tx\n",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(trim_spaces("s")).collect()]
    assert got == ["x"] * len(UNICODE_SPACES) + ["\tx\n", None]
    assert len(UNICODE_SPACES) == 17


def test_empty_delivery_changes_nothing(spark, warehouse):
    from quayside.operators import incremental
    from quayside.plans import jobs
    from quayside.sources.schemas import ORDER_DELIVERIES

    fact = marts.fct_orders(staging.stg_orders(spark.createDataFrame(ORDERS, RAW_ORDERS)))
    stored = warehouse.write_table(fact, *jobs.FCT_ORDERS, note="build")
    empty = spark.createDataFrame([], ORDER_DELIVERIES)
    updated = jobs.incremental_fct_orders(warehouse, incremental.typed_extract(empty))
    assert canon(spark_rows(updated)) == canon(spark_rows(stored))
    replayed = jobs.replay_deliveries(warehouse, empty)
    assert canon(spark_rows(replayed)) == canon(spark_rows(stored))
