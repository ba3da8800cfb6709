"""The order fact as it stood after every delivery.

No version of the fact is built. Each delivery takes some rows out of the fact and puts others
in; these changes, summed over the deliveries so far, give any count or sum of any version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.numeric import cents, exact_sum
from quayside.operators.marts import FCT_ORDER_COLUMNS, revenue_orders
from quayside.operators.quality import ACCEPTED_STATUSES, check_unique, orphan_counts
from quayside.operators.skew import with_rare_key_flag

REST = [c for c in FCT_ORDER_COLUMNS if c != "order_id"]


def fact_changes(base: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows that each delivery takes out of the fact (sign -1) and puts in (sign 1).

    base: the fact before any delivery. deliveries: typed orders with batch_id and extracted_at.
    An order counts with the latest record received so far, ties going to the greatest; its
    first delivery replaces all its rows of base. Records without an order_id change nothing.
    """
    record = F.struct("extracted_at", *REST)
    by_batch = deliveries.where("order_id IS NOT NULL").groupBy("order_id", "batch_id").agg(F.max(record).alias("r"))
    so_far = Window.partitionBy("order_id").orderBy("batch_id")  # at most one row per delivery
    states = by_batch.withColumn("r", F.max("r").over(so_far)).withColumn("before", F.lag("r").over(so_far))
    changed = states.where(~F.col("r").eqNullSafe(F.col("before")))
    sides = F.array(F.struct(F.lit(1).alias("sign"), "r"), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("r")))
    moved = changed.select("batch_id", "order_id", F.inline(sides)).where("r IS NOT NULL")
    first = by_batch.groupBy("order_id").agg(F.min("batch_id").alias("batch_id"))
    replaced = base.join(first, "order_id").select("batch_id", F.lit(-1).alias("sign"), *FCT_ORDER_COLUMNS)
    return moved.select("batch_id", "sign", "order_id", *[f"r.{c}" for c in REST]).unionByName(replaced)


def _running(changes: DataFrame, base: DataFrame, keys: list[str], sums: list[str], batches: DataFrame) -> DataFrame:
    """Sums per key for the fact before any delivery (batch_id NULL) and after every one.

    base and changes hold what each contributes. A key gets a row for every delivery from its
    first contribution on, also where nothing changed.
    """
    steps = base.withColumn("batch_id", F.lit(None).cast("long")).unionByName(changes)
    in_turn = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("batch_id"))
    steps = steps.select("batch_id", *keys, *[F.sum(c).over(in_turn).alias(c) for c in sums], F.lead("batch_id").over(in_turn).alias("until"))
    steps = steps.withColumn("ids", batches.select(F.collect_set("batch_id")).scalar())  # one number per delivery
    from_here = F.filter("ids", lambda b: (b > F.coalesce("batch_id", b - 1)) & (b < F.coalesce("until", b + 1)))
    lasting = F.concat(F.array("batch_id"), from_here)
    return steps.select(F.explode(lasting).alias("batch_id"), *keys, *sums)


def daily_revenue_versions(base: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The daily revenue report before any delivery (batch_id NULL) and after every one."""
    sums = ["nb_orders", "nb_amounts", "cents", "rest"]

    def contributions(rows: DataFrame, by: list[str], sign: Column) -> DataFrame:
        whole = cents("amount")
        part = F.col("amount") - whole / 100.0
        values = [F.lit(1), F.when(F.col("amount").isNotNull(), 1).otherwise(0), F.coalesce(whole, F.lit(0)), F.coalesce(part, F.lit(0.0))]
        return revenue_orders(rows).groupBy(*by).agg(*[F.sum(v * sign).alias(s) for v, s in zip(values, sums, strict=True)])

    changes = contributions(fact_changes(base, deliveries), ["batch_id", "order_date"], F.col("sign"))
    running = _running(changes, contributions(base, ["order_date"], F.lit(1)), ["order_date"], sums, deliveries)
    revenue = F.when(F.col("nb_amounts") > 0, F.col("cents") / 100.0 + F.col("rest"))
    return running.where("nb_orders > 0").select("batch_id", "order_date", "nb_orders", revenue.alias("total_revenue"))


def order_check_versions(base: DataFrame, deliveries: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """Failures of the five order checks before any delivery (batch_id NULL) and after every one.

    customer_keys: all customer_id values ever sent. change is the difference to the fact before.
    """
    rows = base.withColumns({"batch_id": F.lit(None).cast("long"), "sign": F.lit(1)})
    rows = rows.unionByName(fact_changes(base, deliveries))
    rows = with_rare_key_flag(rows, "customer_id", orphan_counts(rows, "customer_id", customer_keys, "customer_id"), "orphan")
    repeated = with_rare_key_flag(rows, "order_id", check_unique(base, "order_id"), "repeated").where("repeated")
    # A repeated key fails once, until its first delivery leaves a single row of it.
    once = repeated.groupBy("order_id", "batch_id").agg(F.sum("sign").alias("n"))
    in_turn = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("batch_id"))
    once = once.withColumn("fails", (F.sum("n").over(in_turn) > 1).cast("int"))
    once = once.select("batch_id", (F.col("fails") - F.coalesce(F.lag("fails").over(in_turn), F.lit(0))).alias("n"))
    # An unlisted status fails once, as long as any order has it.
    unlisted = rows.where(~F.col("status").isin(*ACCEPTED_STATUSES)).groupBy("status", "batch_id").agg(F.sum("sign").alias("n"))
    in_turn = Window.partitionBy("status").orderBy(F.asc_nulls_first("batch_id"))
    unlisted = unlisted.withColumn("fails", (F.sum("n").over(in_turn) > 0).cast("int"))
    unlisted = unlisted.select("batch_id", (F.col("fails") - F.coalesce(F.lag("fails").over(in_turn), F.lit(0))).alias("n"))
    checks = {
        ("unique", "order_id"): once,
        ("not_null", "order_id"): rows.where("order_id IS NULL").select("batch_id", F.col("sign").alias("n")),
        ("not_null", "customer_id"): rows.where("customer_id IS NULL").select("batch_id", F.col("sign").alias("n")),
        ("relationships", "customer_id"): rows.where("orphan").select("batch_id", F.col("sign").alias("n")),
        ("accepted_values", "status"): unlisted,
    }
    names = rows.sparkSession.createDataFrame([(*c, 0) for c in checks], "check string, column_name string, failures long")
    steps = None
    for (check, column), part in checks.items():
        part = part.select("batch_id", F.lit(check).alias("check"), F.lit(column).alias("column_name"), F.col("n").cast("long").alias("failures"))
        steps = part if steps is None else steps.unionByName(part)
    keys = ["check", "column_name"]
    steps = steps.groupBy("batch_id", *keys).agg(F.sum("failures").alias("failures"))
    start = steps.where("batch_id IS NULL").drop("batch_id").unionByName(names).groupBy(*keys).agg(F.sum("failures").alias("failures"))
    running = _running(steps.where("batch_id IS NOT NULL"), start, keys, ["failures"], deliveries)
    before = F.lag("failures").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("batch_id")))
    return running.select("batch_id", *keys, "failures", (F.col("failures") - before).alias("change"))


def net_changes(base: DataFrame, latest: DataFrame) -> DataFrame:
    """What differs between the fact before and after all deliveries, as deletes and inserts.

    latest: the latest record of every delivered order. Rows compare whole, so an order restated
    as it was gives nothing. base without the deletes and with the inserts is the new fact.
    """
    replaced = base.join(latest.select("order_id"), "order_id", "left_semi").select(*FCT_ORDER_COLUMNS)
    signed = replaced.withColumn("n", F.lit(-1)).unionByName(latest.withColumn("n", F.lit(1)))
    net = signed.groupBy(*FCT_ORDER_COLUMNS).agg(F.sum("n").alias("n")).where("n <> 0")
    copies = F.sequence(F.lit(1), F.abs("n"))
    change = F.when(F.col("n") > 0, "insert").otherwise("delete").alias("change")
    return net.select(*FCT_ORDER_COLUMNS, change, F.explode(copies).alias("copy")).drop("copy")


def revenue_change_reasons(base: DataFrame, latest: DataFrame) -> DataFrame:
    """Per day, revenue before and after all deliveries and what moved it.

    latest: the latest record of every delivered order. new_orders: orders that base lacks;
    gained and lost: orders that count for the day only after or only before; repriced: those
    that count for it both times.
    """
    replaced = base.join(latest.select("order_id"), "order_id", "left_semi").select(*FCT_ORDER_COLUMNS)
    known = replaced.select("order_id").distinct().withColumn("known", F.lit(True))
    old = replaced.withColumns({"after": F.lit(False), "known": F.lit(True)})
    both = revenue_orders(old.unionByName(latest.join(known, "order_id", "left").withColumn("after", F.lit(True))))
    amount = F.coalesce("amount", F.lit(0.0))
    orders = both.groupBy("order_id", "order_date").agg(
        exact_sum(F.when(F.col("after"), amount).otherwise(-amount)).alias("moved"),
        F.bool_or("after").alias("is_after"),
        F.bool_or(~F.col("after")).alias("was_before"),
        F.bool_or("known").alias("known"),
    )
    reason = (
        F.when(F.col("known").isNull(), "new_orders")
        .when(~F.col("was_before"), "gained")
        .when(~F.col("is_after"), "lost")
        .otherwise("repriced")
    )
    before = revenue_orders(base).groupBy("order_date").agg(exact_sum(amount).alias("moved"))
    parts = before.withColumn("reason", F.lit("before")).unionByName(orders.select("order_date", "moved", reason.alias("reason")))
    reasons = ["new_orders", "gained", "lost", "repriced"]
    days = parts.groupBy("order_date").agg(
        *[F.coalesce(exact_sum(F.when(F.col("reason") == r, F.col("moved"))), F.lit(0.0)).alias(r) for r in ("before", *reasons)],
        exact_sum("moved").alias("after"),
    )
    columns = {"before": "revenue_before", **{r: r for r in reasons}, "after": "revenue_after"}
    return days.select("order_date", *[F.round(c, 2).alias(name) for c, name in columns.items()])
