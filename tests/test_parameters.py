"""Jobs with parameters, stopped and continued, and jobs that describe or reconcile tables."""

from __future__ import annotations

import re
import tempfile
from collections import Counter

import pytest

from quayside import apps, cli
from quayside.operators import profiling, staging
from quayside.plans import jobs
from quayside.plans.warehouse import WAREHOUSE_CONF, Warehouse
from quayside.sources.extracts import read_named_extract
from quayside.sources.schemas import RAW_ORDERS
from tests.conftest import data_dir
from tests.helpers import canon, spark_rows


@pytest.fixture()
def own_warehouse(spark, scratch_root):
    """A new folder as the session's warehouse for one test."""
    before = spark.conf.get(WAREHOUSE_CONF, None)
    spark.conf.set(WAREHOUSE_CONF, tempfile.mkdtemp(prefix="wh-", dir=scratch_root))
    yield Warehouse.default(spark)
    if before is None:
        spark.conf.unset(WAREHOUSE_CONF)
    else:
        spark.conf.set(WAREHOUSE_CONF, before)


def test_generators_take_sizes_seed_and_day(spark, own_warehouse):
    nowhere = "/no/such/folder"  # with all parameters given, no extract is read
    customers = apps.generate_customers(spark, nowhere, customers=50, seed=7, as_of="2026-01-31")
    orders = apps.generate_orders(spark, nowhere, orders=200, customers=50, seed=7, as_of="2026-01-31")
    assert (customers.count(), orders.count()) == (50, 200)
    assert {r[0] for r in orders.select("customer_id").collect()} <= {r[0] for r in customers.select("customer_id").collect()}
    assert orders.agg({"order_date": "max"}).first()[0] <= "2026-01-31"
    assert apps.run_demo_flow(spark, nowhere, 50, 200, 7, "2026-01-31").where("passed").count() == 17


def test_replay_goes_on_at_the_first_batch_not_applied(spark, own_warehouse):
    folder = data_dir()
    deliveries = read_named_extract(spark, folder, "order_deliveries").where("batch_id <= 4")
    own_warehouse.write_table(apps._fct(spark, folder), *jobs.FCT_ORDERS, note="build")
    whole = canon(spark_rows(jobs.replay_deliveries(own_warehouse, deliveries)))
    own_warehouse.write_table(apps._fct(spark, folder), *jobs.FCT_ORDERS, note="build")
    jobs.replay_deliveries(own_warehouse, deliveries.where("batch_id <= 2"))  # stopped here
    before = own_warehouse.history(*jobs.FCT_ORDERS).count()
    assert canon(spark_rows(jobs.replay_deliveries(own_warehouse, deliveries))) == whole
    assert own_warehouse.history(*jobs.FCT_ORDERS).count() == before + 2


def test_a_named_stream_is_resumed(spark, own_warehouse):
    folder = data_dir()
    first = canon(spark_rows(apps.stream_upsert_fct_orders(spark, folder, name="orders")))
    versions = own_warehouse.history(*jobs.FCT_ORDERS).where("note = 'build'").count()
    assert canon(spark_rows(apps.stream_upsert_fct_orders(spark, folder, name="orders"))) == first
    assert own_warehouse.history(*jobs.FCT_ORDERS).where("note = 'build'").count() == versions


def test_settings_are_typed_and_checked():
    given = cli.parameters(apps.run_demo_flow, ["seed=7", "customers=50", "as_of=2026-01-31"])
    assert given == {"seed": 7, "customers": 50, "as_of": "2026-01-31"}
    assert cli.parameters(apps.replay_deliveries, ["resume=true"]) == {"resume": True}
    assert cli.main(["run", "top_customers", "/no/such/folder", "--set", "seed=1"]) == 2


def test_deliveries_reconcile_per_record(spark, folder):
    keys = ("order_id", "batch_id", "extracted_at")
    landed, loaded = (Counter(map(tuple, read_named_extract(spark, folder, t).select(*keys).collect())) for t in ("delivery_arrivals", "order_deliveries"))
    want = {}
    for record in landed | loaded:
        row = want.setdefault(record[1], [0, 0, 0, 0])
        m, n = landed[record], loaded[record]
        for i, value in enumerate((m, n, max(m - n, 0), max(n - m, 0))):
            row[i] += value
    assert {r[0]: [*r[1:]] for r in apps.reconcile_landed_deliveries(spark, folder).collect()} == want
    a = spark.createDataFrame([("x", 1, None)] * 3 + [(None, 1, None), ("y", 2, None)], "order_id string, batch_id long, extracted_at timestamp")
    b = spark.createDataFrame([("x", 1, None), ("z", 1, None), (None, 1, None), ("z", 3, None)], a.schema)
    assert sorted(map(tuple, profiling.reconcile_deliveries(a, b).collect())) == [(1, 4, 3, 2, 1), (2, 1, 0, 1, 0), (3, 0, 1, 0, 1)]


def test_columns_are_described(spark, folder, own_warehouse):
    got = {(r["table_name"], r["column_name"]): r for r in apps.profile_warehouse(spark, folder).collect()}
    frames = jobs.warehouse_frames(own_warehouse)
    assert len(got) == 43
    for table in apps.WAREHOUSE_TABLES:
        rows = frames[table].collect()
        for position, (column, kind) in enumerate(frames[table].dtypes, 1):
            values = [r[column] for r in rows if r[column] is not None]
            text = sorted(map(str, values), key=str.encode) if kind in ("string", "date") and values else [None]
            numbers = sorted(map(float, values)) if kind in ("double", "bigint") and values else [None]
            distinct = None if kind == "double" else len({*values})
            want = (table, column, position, kind, len(rows), len(rows) - len(values), distinct, text[0], text[-1], numbers[0], numbers[-1])
            assert tuple(got[table, column]) == want
    empty = profiling.profile_columns({"none": frames["fct_orders"].limit(0)})
    assert {tuple(r)[4:7] for r in empty.where("data_type <> 'double'").collect()} == {(0, 0, 0)}


def test_profile_shuffles_distinct_values_only(spark):
    df = spark.createDataFrame([("a", 1.5), ("a", None), (None, 2.0)], "k string, v double")
    profile = profiling.profile_columns({"t": df})
    got = {r["column_name"]: (r["n_nulls"], r["n_distinct"], r["smallest"], r["largest_number"]) for r in profile.collect()}
    assert got == {"k": (1, 1, "a", None), "v": (1, None, None, 2.0)}
    plan = profile._jdf.queryExecution().executedPlan().toString()
    by_value = [line for line in plan.splitlines() if "Aggregate(keys=[position" in line]
    assert by_value and not any("min(" in line or "sum(" in line for line in by_value)


def test_a_view_is_profiled_in_the_pass_over_its_table(spark, tmp_path):
    rows = [("O1", None, "2024-01-02", 1.5, "PAID"), ("O1", "C1", None, None, "paid"), (None, None, "2024-01-01", -2.0, None)]
    spark.createDataFrame(rows, RAW_ORDERS).write.parquet(f"{tmp_path}/orders")
    tables = {name: spark.read.parquet(f"{tmp_path}/orders") for name in ("orders", "staged")}
    tables["staged"] = staging.stg_orders(tables["staged"])
    profile = profiling.profile_columns(tables)
    got = {tuple(r)[:2]: tuple(r)[4:] for r in profile.collect()}
    assert got["orders", "order_id"] == got["staged", "order_id"] == (3, 1, 1, "O1", "O1", None, None)
    assert got["orders", "amount"] == got["staged", "amount"] == (3, 1, None, None, None, -2.0, 1.5)
    assert got["orders", "status"] == (3, 1, 2, "PAID", "paid", None, None)
    assert got["staged", "status"] == (3, 1, 1, "paid", "paid", None, None)
    assert got["staged", "order_date"] == (3, 1, 2, "2024-01-01", "2024-01-02", None, None)
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert len(set(re.findall(r"AS mergedValue#\d+", plan))) == 1
