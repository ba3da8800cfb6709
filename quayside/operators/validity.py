"""The valid part of raw customers and orders, and the reasons of all that is not.

A record sent several times over is one record. A key whose records differ belongs to none of
them, as nothing tells which is right. An order needs a valid customer, so a customer's fault
takes the orders with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.quality import ACCEPTED_STATUSES, check_unique, named_reasons, orphan_counts
from quayside.operators.skew import computed_once, with_rare_key_flag

REPEATED, CONFLICT = "__repeated", "__conflict"


def with_key_faults(rows: DataFrame, key: str) -> DataFrame:
    """Adds whether a row's key is on other rows too, and whether any of these differ from it.

    Repeated keys are found over counts per key. Only their rows, usually few, are then compared
    as a whole; the others are not shuffled. Each set of keys is found by one pass over the rows.
    """
    flagged = with_rare_key_flag(rows, key, computed_once(check_unique(rows, key)), REPEATED)
    versions = flagged.where(REPEATED).select(rows.columns).distinct()
    return with_rare_key_flag(flagged, key, computed_once(check_unique(versions, key)), CONFLICT)


def customer_faults(customers: DataFrame) -> DataFrame:
    """Customers as read, with sorted `reasons` why they are invalid and whether they repeat a key.

    Reasons: customer_id_null, customer_id_conflict (rows with that key differ).
    """
    reasons = named_reasons((F.col("customer_id").isNull(), "customer_id_null"), (F.col(CONFLICT), "customer_id_conflict"))
    return with_key_faults(customers, "customer_id").select(*customers.columns, REPEATED, reasons.alias("reasons"))


def order_faults(orders: DataFrame, valid_customers: DataFrame) -> DataFrame:
    """Orders as read, with sorted `reasons` why they are invalid and whether they repeat a key.

    Reasons: order_id_null, order_id_conflict (rows with that key differ), customer_id_null,
    customer_not_valid (no valid customer has exactly that key), status_not_accepted.
    """
    unknown = computed_once(orphan_counts(orders, "customer_id", valid_customers, "customer_id"))
    rows = with_rare_key_flag(with_key_faults(orders, "order_id"), "customer_id", unknown, "__unknown")
    reasons = named_reasons(
        (F.col("order_id").isNull(), "order_id_null"),
        (F.col(CONFLICT), "order_id_conflict"),
        (F.col("customer_id").isNull(), "customer_id_null"),
        (F.col("__unknown"), "customer_not_valid"),
        (~F.col("status").isin(*ACCEPTED_STATUSES), "status_not_accepted"),
    )
    return rows.select(*orders.columns, REPEATED, reasons.alias("reasons"))


def without_copies(faults: DataFrame) -> DataFrame:
    """The rows and their reasons, with each valid record once; invalid ones stay as often as sent.

    Rows whose key does not repeat are not shuffled.
    """
    columns = [c for c in faults.columns if c != REPEATED]
    copies = F.col(REPEATED) & (F.size("reasons") == 0)
    return faults.where(~copies).select(columns).unionByName(faults.where(copies).select(columns).distinct())
