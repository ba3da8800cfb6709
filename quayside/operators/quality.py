"""Data-quality checks.

A check is a query that returns the offending records; an empty result means it passes.
Each kind exists twice:

* a violations function returning the offending rows (or values with their counts), and
* a failure count used by the check suite, written so that it never moves raw rows through a
  skewed shuffle: uniqueness and relationship counts are taken over per-key counts, which
  partial aggregation builds map-side.

`run_checks` evaluates a whole suite in one Spark job and returns one summary row per check.
A failing check never stops the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.marts import MODELS_SQL
from quayside.operators.skew import attach_by_key, key_counts, with_key_match, with_rare_key_flag
from quayside.sources.schemas import CHECK_SUMMARY

# Status values the source system may send, exactly as written.
ACCEPTED_STATUSES = ("created", "paid", "shipped", "cancelled", "refunded")


# ---------------------------------------------------------------- violations (rows)


def check_unique(df: DataFrame, column: str, count_name: str = "n", *, with_null: bool = False) -> DataFrame:
    """One row per non-NULL value found on more than one row, with its row count.

    With with_null, NULL is listed too if any row has it.
    """
    found = F.col(count_name) > 1
    if with_null:
        found |= F.col(column).isNull()
    return key_counts(df, column, count_name, with_null=with_null).where(found)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose column is NULL (an empty string passes)."""
    return df.where(F.col(column).isNull())


def check_accepted_values(
    df: DataFrame, column: str, values: Iterable[str], count_name: str = "n"
) -> DataFrame:
    """One row per distinct non-NULL value not exactly in `values`, with its row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Every child row whose non-NULL key equals no parent key (exact comparison).

    The orphan keys are found first, over per-key counts; while they are few, no child row is
    shuffled.
    """
    flagged = with_rare_key_flag(child, column, orphan_counts(child, column, parent, field), "__orphan")
    return flagged.where("__orphan").select(*child.columns)


def check_rule(df: DataFrame, violation: Column) -> DataFrame:
    """Rows for which a business rule is broken; NULL counts as not broken."""
    return df.where(F.coalesce(violation, F.lit(False)))


def check_not_null_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (row, column) pair whose column is NULL, with column_name first."""
    parts = [df.where(F.col(c).isNull()).select(F.lit(c).alias("column_name"), *df.columns) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orders_before_signup(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Orders dated before their customer signed up, with the signup day.

    The signup day is the earliest one the dimension holds for the exact customer key, so a
    repeated customer never multiplies an order. Orders without a date, a matched customer or
    a known signup day are not reported. The lookup is the skew-safe key join, as a guest
    account can hold a large share of all orders.
    """
    signups = (
        dim.where(F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("signup_date").alias("signup_date"))
    )
    matched = attach_by_key(fct, "customer_id", signups)
    return matched.where(F.col("order_date") < F.col("signup_date"))


def revenue_amount_violations(fct: DataFrame, statuses: Iterable[str] = ("paid", "shipped")) -> DataFrame:
    """Revenue orders whose amount cannot be right: NULL, zero or negative, with the reason."""
    reason = (
        F.when(F.col("amount").isNull(), F.lit("amount_null"))
        .when(F.col("amount") == 0, F.lit("amount_zero"))
        .when(F.col("amount") < 0, F.lit("amount_negative"))
    )
    revenue = fct.where(F.col("status").isin(*statuses))
    return revenue.withColumn("reason", reason).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- failure counts


def _one(df: DataFrame) -> DataFrame:
    return df.select(F.coalesce(F.col("failures").cast("bigint"), F.lit(0).cast("bigint")).alias("failures"))


def _beside_nulls(found: DataFrame, column: str, failures: Column) -> DataFrame:
    """The sum of `failures` over counted values (n), and apart from it the rows without a value.

    A not-null check of the same column thus needs no scan of its own.
    """
    has_value = F.col(column).isNotNull()
    sums = {"failures": F.sum(F.when(has_value, failures)), "n_null": F.sum(F.when(~has_value, F.col("n")))}
    return found.agg(*[F.coalesce(total, F.lit(0)).cast("bigint").alias(name) for name, total in sums.items()])


def count_unique_failures(df: DataFrame, column: str) -> DataFrame:
    return _beside_nulls(check_unique(df, column, with_null=True), column, F.lit(1))


def count_not_null_failures(df: DataFrame, column: str) -> DataFrame:
    return _one(df.agg(F.count_if(F.col(column).isNull()).alias("failures")))


def count_accepted_values_failures(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    return _one(check_accepted_values(df, column, values).agg(F.count(F.lit(1)).alias("failures")))


def orphan_counts(
    child: DataFrame, column: str, parent: DataFrame, field: str, *, with_null: bool = False
) -> DataFrame:
    """Child rows (n) per non-NULL key without parent: each key is one row after the partial
    aggregation, so a hot key costs nothing extra in the join. With with_null, NULL is listed too."""
    parents = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    return key_counts(child, column, "n", with_null=with_null).join(parents, column, "left_anti")


def count_relationship_failures(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    return _beside_nulls(orphan_counts(child, column, parent, field, with_null=True), column, F.col("n"))


def count_rule_failures(df: DataFrame, violation: Column) -> DataFrame:
    return _one(df.agg(F.count_if(F.coalesce(violation, F.lit(False))).alias("failures")))


# ---------------------------------------------------------------- suites


@dataclass(frozen=True)
class Check:
    """A named check on one column of one table.

    `failures` receives the mapping of table names to DataFrames and returns a one-row
    DataFrame with the column 'failures'. Checks that count the values of their column add
    'n_null', its rows without a value.
    """

    check: str
    table_name: str
    column_name: str
    failures: Callable[[Mapping[str, DataFrame]], DataFrame]
    # For checks that count rows of their own table by a row condition: the condition. A
    # suite evaluates all such checks of one table in a single aggregation (one scan).
    row_violation: Callable[[], Column] | None = None


def unique(table: str, column: str) -> Check:
    return Check("unique", table, column, lambda t: count_unique_failures(t[table], column))


def not_null(table: str, column: str) -> Check:
    return Check(
        "not_null",
        table,
        column,
        lambda t: count_not_null_failures(t[table], column),
        lambda: F.col(column).isNull(),
    )


def accepted_values(table: str, column: str, values: Iterable[str]) -> Check:
    values = tuple(values)
    return Check(
        "accepted_values", table, column, lambda t: count_accepted_values_failures(t[table], column, values)
    )


def relationships(table: str, column: str, parent: str, field: str) -> Check:
    return Check(
        "relationships",
        table,
        column,
        lambda t: count_relationship_failures(t[table], column, t[parent], field),
    )


def non_negative(table: str, column: str) -> Check:
    return Check(
        "non_negative",
        table,
        column,
        lambda t: count_rule_failures(t[table], F.col(column) < 0),
        lambda: F.coalesce(F.col(column) < 0, F.lit(False)),
    )


# The checks declared on the warehouse: raw, staging and mart tables.
DECLARED_CHECKS: tuple[Check, ...] = (
    unique("raw_customers", "customer_id"),
    not_null("raw_customers", "customer_id"),
    unique("raw_orders", "order_id"),
    not_null("raw_orders", "order_id"),
    not_null("raw_orders", "customer_id"),
    relationships("raw_orders", "customer_id", "raw_customers", "customer_id"),
    accepted_values("raw_orders", "status", ACCEPTED_STATUSES),
    unique("stg_customers", "customer_id"),
    not_null("stg_customers", "customer_id"),
    unique("stg_orders", "order_id"),
    not_null("stg_orders", "order_id"),
    not_null("stg_orders", "customer_id"),
    relationships("stg_orders", "customer_id", "stg_customers", "customer_id"),
    unique("dim_customers", "customer_id"),
    not_null("dim_customers", "customer_id"),
    unique("fct_orders", "order_id"),
    not_null("fct_orders", "order_id"),
)

# The daily revenue report checks: no NULL in its three columns and no negative revenue.
DAILY_REVENUE_CHECKS: tuple[Check, ...] = (
    not_null("rpt_daily_revenue", "order_date"),
    not_null("rpt_daily_revenue", "nb_orders"),
    not_null("rpt_daily_revenue", "total_revenue"),
    non_negative("rpt_daily_revenue", "total_revenue"),
)

EXTENDED_CHECKS: tuple[Check, ...] = DECLARED_CHECKS + DAILY_REVENUE_CHECKS

RAW_ORDER_CHECKS: tuple[Check, ...] = tuple(c for c in DECLARED_CHECKS if c.table_name == "raw_orders")


def checks_for_table(table_name: str, checks: Sequence[Check] = EXTENDED_CHECKS) -> tuple[Check, ...]:
    """The checks of a suite that belong to one table (none for an unknown name)."""
    return tuple(c for c in checks if c.table_name == table_name)


def _summary_rows(counts: DataFrame, counted: Mapping[str, Check]) -> DataFrame:
    """One summary row per column of a one-row frame that holds the failures of a check."""
    rows = [
        F.struct(
            F.lit(c.check).alias("check"),
            F.lit(c.table_name).alias("table_name"),
            F.lit(c.column_name).alias("column_name"),
            F.col(failures).alias("failures"),
        )
        for failures, c in counted.items()
    ]
    return counts.select(F.inline(F.array(*rows)))


def check_results(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Lazy summary (check, table_name, column_name, failures, passed) of a suite."""
    spark = next(iter(tables.values())).sparkSession if tables else SparkSession.active()
    if not checks:
        return spark.createDataFrame([], CHECK_SUMMARY)
    parts = []
    by_row = [c for c in checks if c.row_violation is not None]
    for c in (c for c in checks if c.row_violation is None):
        counts, counted = c.failures(tables), {"failures": c}
        of_nulls = ("not_null", c.table_name, c.column_name)
        nulls = next((r for r in by_row if (r.check, r.table_name, r.column_name) == of_nulls), None)
        if nulls is not None and "n_null" in counts.columns:
            by_row.remove(nulls)
            counted["n_null"] = nulls
        parts.append(_summary_rows(counts, counted))
    row_checks: dict[str, list[Check]] = {}
    for c in by_row:
        row_checks.setdefault(c.table_name, []).append(c)
    for table, group in row_checks.items():
        counted = {f"f{i}": c for i, c in enumerate(group)}
        counts = tables[table].agg(*[F.count_if(c.row_violation()).cast("bigint").alias(f) for f, c in counted.items()])
        parts.append(_summary_rows(counts, counted))
    parts = [p.withColumn("passed", F.col("failures") == 0) for p in parts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ChecksFailed(RuntimeError):
    """Raised after a suite ran with at least one failing check; carries the summary."""

    def __init__(self, summary: DataFrame, failed: list[tuple[str, str, str, int]]):
        self.summary = summary
        self.failed = failed
        listing = ", ".join(f"{c}({t}.{col})={n}" for c, t, col, n in failed)
        super().__init__(f"{len(failed)} data check(s) failed: {listing}")


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check], *, raise_on_failure: bool = False) -> DataFrame:
    """Run every check of a suite in one Spark job and return the summary.

    The summary holds one row per check, so collecting it is bounded by the suite size; it is
    returned as a small in-memory DataFrame that no longer depends on the checked tables.
    With raise_on_failure, a ChecksFailed carrying the summary is raised after all checks ran.
    """
    spark = next(iter(tables.values())).sparkSession if tables else SparkSession.active()
    rows = check_results(tables, checks).collect()
    order = {(c.check, c.table_name, c.column_name): i for i, c in enumerate(checks)}
    rows = sorted(rows, key=lambda r: order[(r["check"], r["table_name"], r["column_name"])])
    summary = spark.createDataFrame([tuple(r) for r in rows], CHECK_SUMMARY)
    failed = [(r["check"], r["table_name"], r["column_name"], r["failures"]) for r in rows if not r["passed"]]
    if raise_on_failure and failed:
        raise ChecksFailed(summary, failed)
    return summary


# ---------------------------------------------------------------- row-level validation


def named_reasons(*conditions: tuple[Column, str]) -> Column:
    """Sorted names of the conditions that hold, as an array (empty when none holds).

    Built with concat_ws, which skips NULLs, and split; unlike filter or array_sort with a
    comparator these are compiled by whole-stage code generation. Reason names contain no
    comma and are listed in sorted order, so the result is sorted.
    """
    ordered = sorted(conditions, key=lambda c: c[1])
    joined = F.concat_ws(",", *[F.when(cond, F.lit(name)) for cond, name in ordered])
    return F.when(joined == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(joined, ","))


def order_reasons(
    orders: DataFrame,
    customers: DataFrame,
    *,
    statuses: Iterable[str] = ACCEPTED_STATUSES,
    check_repeated_keys: bool = True,
) -> DataFrame:
    """Orders as read plus `reasons`, the sorted list of the order checks each row breaks.

    Reasons: order_id_null, order_id_repeated (its order_id is on more than one row),
    customer_id_null, customer_id_orphan (no customer has exactly that key) and
    status_not_accepted (a non-NULL status that is not exactly listed). Repeated and orphan keys
    are found first, over per-key counts; while they are few, no order row is shuffled. Without
    check_repeated_keys, as for the small batches of a stream, one skew-safe join looks the
    customers up instead, which reads them only once.
    """
    statuses = tuple(statuses)
    cols = orders.columns
    conditions = [(F.col("order_id").isNull(), "order_id_null")]
    if check_repeated_keys:
        rows = with_rare_key_flag(orders, "order_id", check_unique(orders, "order_id"), "__repeated")
        conditions.append((F.col("__repeated"), "order_id_repeated"))
        orphans = orphan_counts(orders, "customer_id", customers, "customer_id")
        rows = with_rare_key_flag(rows, "customer_id", orphans, "__orphan")
    else:
        rows = with_key_match(orders, "customer_id", customers.select("customer_id"), "__has_customer")
        rows = rows.withColumn("__orphan", ~F.coalesce("__has_customer", F.lit(True)))
    conditions += [
        (F.col("customer_id").isNull(), "customer_id_null"),
        (F.col("__orphan"), "customer_id_orphan"),
        (F.col("status").isNotNull() & ~F.col("status").isin(*statuses), "status_not_accepted"),
    ]
    return rows.select(*cols, named_reasons(*conditions).alias("reasons"))


def split_quarantine(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows without the reasons column, quarantined rows with their reasons)."""
    clean = validated.where(F.size("reasons") == 0).drop("reasons")
    bad = validated.where(F.size("reasons") > 0)
    return clean, bad


def customer_key_conflicts(raw_customers: DataFrame) -> DataFrame:
    """Non-NULL customer keys whose rows are not all identical.

    n_versions counts distinct whole-row contents (a struct, so NULL equals NULL). Spark plans
    the distinct count as a two-level aggregate on (key, row), which removes exact copies
    map-side before anything is shuffled.
    """
    row = F.struct(*[F.col(c) for c in raw_customers.columns])
    return (
        raw_customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row).alias("n_versions"))
        .where(F.col("n_versions") > 1)
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw extracts, built on the model CTEs of the marts module.

_STATUS_LIST_SQL = "(" + ", ".join(f"'{s}'" for s in ACCEPTED_STATUSES) + ")"

CHECK_UNIQUE_CUSTOMER_ID_SQL = """SELECT customer_id, count(*) AS n FROM raw_customers
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1"""

CHECK_NOT_NULL_CUSTOMER_ID_SQL = "SELECT * FROM raw_customers WHERE customer_id IS NULL"

CHECK_UNIQUE_ORDER_ID_SQL = """SELECT order_id, count(*) AS n FROM raw_orders
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

CHECK_NOT_NULL_ORDER_ID_SQL = "SELECT * FROM raw_orders WHERE order_id IS NULL"

CHECK_NOT_NULL_ORDER_CUSTOMER_ID_SQL = "SELECT * FROM raw_orders WHERE customer_id IS NULL"

CHECK_ORDER_CUSTOMER_EXISTS_SQL = """SELECT o.* FROM raw_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)"""

CHECK_STG_ORDER_CUSTOMER_EXISTS_SQL = MODELS_SQL + """SELECT o.* FROM stg_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = o.customer_id)"""

CHECK_ACCEPTED_STATUS_SQL = f"""SELECT status, count(*) AS n FROM raw_orders
WHERE status IS NOT NULL AND status NOT IN {_STATUS_LIST_SQL} GROUP BY status"""

CHECK_DAILY_REVENUE_NOT_NULL_SQL = MODELS_SQL + """
SELECT 'order_date' AS column_name, * FROM rpt_daily_revenue WHERE order_date IS NULL
UNION ALL SELECT 'nb_orders', * FROM rpt_daily_revenue WHERE nb_orders IS NULL
UNION ALL SELECT 'total_revenue', * FROM rpt_daily_revenue WHERE total_revenue IS NULL"""

CHECK_DAILY_REVENUE_NON_NEGATIVE_SQL = MODELS_SQL + "SELECT * FROM rpt_daily_revenue WHERE total_revenue < 0"

CUSTOMER_KEY_CONFLICTS_SQL = """
SELECT r.customer_id, r.n_rows, v.n_versions
FROM (SELECT customer_id, count(*) AS n_rows FROM raw_customers
      WHERE customer_id IS NOT NULL GROUP BY customer_id) r
JOIN (SELECT customer_id, count(*) AS n_versions
      FROM (SELECT DISTINCT * FROM raw_customers WHERE customer_id IS NOT NULL) d
      GROUP BY customer_id) v ON r.customer_id = v.customer_id
WHERE v.n_versions > 1"""


def _failures_sql(check: str, table: str, column: str, parent: str | None = None) -> str:
    """One summary row for a check, counted the way the check defines failures."""
    head = f"SELECT '{check}' AS \"check\", '{table}' AS table_name, '{column}' AS column_name"
    if check == "unique":
        body = (f"(SELECT count(*) FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL "
                f"GROUP BY {column} HAVING count(*) > 1) x)")
    elif check == "not_null":
        body = f"(SELECT count(*) FROM {table} WHERE {column} IS NULL)"
    elif check == "relationships":
        body = (f"(SELECT count(*) FROM {table} ch WHERE ch.{column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {parent} p WHERE p.customer_id = ch.{column}))")
    elif check == "accepted_values":
        body = (f"(SELECT count(DISTINCT {column}) FROM {table} WHERE {column} IS NOT NULL "
                f"AND {column} NOT IN {_STATUS_LIST_SQL})")
    else:
        body = f"(SELECT count(*) FROM {table} WHERE {column} < 0)"
    return f"{head}, CAST({body} AS BIGINT) AS failures, {body} = 0 AS passed"


DECLARED_CHECK_ROWS = [
    ("unique", "raw_customers", "customer_id", None),
    ("not_null", "raw_customers", "customer_id", None),
    ("unique", "raw_orders", "order_id", None),
    ("not_null", "raw_orders", "order_id", None),
    ("not_null", "raw_orders", "customer_id", None),
    ("relationships", "raw_orders", "customer_id", "raw_customers"),
    ("accepted_values", "raw_orders", "status", None),
    ("unique", "stg_customers", "customer_id", None),
    ("not_null", "stg_customers", "customer_id", None),
    ("unique", "stg_orders", "order_id", None),
    ("not_null", "stg_orders", "order_id", None),
    ("not_null", "stg_orders", "customer_id", None),
    ("relationships", "stg_orders", "customer_id", "stg_customers"),
    ("unique", "dim_customers", "customer_id", None),
    ("not_null", "dim_customers", "customer_id", None),
    ("unique", "fct_orders", "order_id", None),
    ("not_null", "fct_orders", "order_id", None),
]
DAILY_REVENUE_CHECK_ROWS = [
    ("not_null", "rpt_daily_revenue", "order_date", None),
    ("not_null", "rpt_daily_revenue", "nb_orders", None),
    ("not_null", "rpt_daily_revenue", "total_revenue", None),
    ("non_negative", "rpt_daily_revenue", "total_revenue", None),
]


def checks_sql(rows, models_sql: str = MODELS_SQL) -> str:
    """Summary SQL of a list of (check, table, column, parent) over the model CTEs."""
    return models_sql + "\nUNION ALL\n".join(_failures_sql(*r) for r in rows)


RUN_DECLARED_CHECKS_SQL = checks_sql(DECLARED_CHECK_ROWS)
RUN_EXTENDED_CHECKS_SQL = checks_sql(DECLARED_CHECK_ROWS + DAILY_REVENUE_CHECK_ROWS)
RUN_CHECKS_FOR_DAILY_REVENUE_SQL = checks_sql(DAILY_REVENUE_CHECK_ROWS)
RAW_ORDER_CHECKS_SQL = checks_sql([r for r in DECLARED_CHECK_ROWS if r[1] == "raw_orders"])
DEMO_FLOW_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"check\", '{t}' AS table_name, '{col}' AS column_name, "
    f"CAST(0 AS BIGINT) AS failures, true AS passed"
    for c, t, col, _ in DECLARED_CHECK_ROWS
)


def _reasons_sql(with_repeated: bool) -> str:
    parts = ["CASE WHEN o.order_id IS NULL THEN 'order_id_null' END"]
    if with_repeated:
        parts.append("CASE WHEN k.n > 1 THEN 'order_id_repeated' END")
    parts += [
        "CASE WHEN o.customer_id IS NULL THEN 'customer_id_null' END",
        "CASE WHEN o.customer_id IS NOT NULL AND NOT EXISTS "
        "(SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id) THEN 'customer_id_orphan' END",
        f"CASE WHEN o.status IS NOT NULL AND o.status NOT IN {_STATUS_LIST_SQL} THEN 'status_not_accepted' END",
    ]
    return "list_sort(list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL))"


QUARANTINE_RAW_ORDERS_SQL = f"""
SELECT * FROM (
  SELECT o.order_id, o.customer_id, o.order_date, o.amount, o.status, {_reasons_sql(True)} AS reasons
  FROM raw_orders o
  LEFT JOIN (SELECT order_id, count(*) AS n FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id) k
    ON o.order_id = k.order_id
) WHERE len(reasons) > 0"""

QUARANTINE_DELIVERIES_SQL = f"""
SELECT * FROM (
  SELECT o.*, {_reasons_sql(False)} AS reasons FROM order_deliveries o
) WHERE len(reasons) > 0"""

ORDERS_BEFORE_SIGNUP_SQL = MODELS_SQL + """, signups AS (
  SELECT customer_id, min(signup_date) AS signup_date FROM dim_customers
  WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY customer_id)
SELECT f.*, s.signup_date FROM fct_orders f JOIN signups s ON f.customer_id = s.customer_id
WHERE f.order_date < s.signup_date"""

REVENUE_AMOUNT_VIOLATIONS_SQL = MODELS_SQL + """SELECT *,
       CASE WHEN amount IS NULL THEN 'amount_null' WHEN amount = 0 THEN 'amount_zero'
            ELSE 'amount_negative' END AS reason
FROM revenue_orders WHERE amount IS NULL OR amount <= 0"""
