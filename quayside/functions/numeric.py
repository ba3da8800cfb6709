"""Numeric helpers.

Revenue totals must not depend on the order in which partial sums meet: a plain double sum
changes in its last bits with the partitioning, the number of executors or a streaming
restart. `exact_sum` splits every amount into whole cents, summed as a 64-bit integer
(exact and associative), and the remainder below a cent, summed as a double. For amounts
with at most two decimals, which is what currency amounts are, the remainder is exactly 0,
so the total is the correctly rounded double of the exact decimal sum whatever the order of
addition. Finer amounts only add the rounding of their sub-cent parts.

Both halves are plain long and double aggregates, so they stay inside whole-stage code
generation and cost little more than a double sum (a decimal(28,6) sum costs about twice
as much). A NaN or infinite amount stops the job, whatever the session's ANSI setting, instead
of silently vanishing from a total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: Column | str) -> Column:
    """Whole cents of an amount, rounded half away from zero; fails on NaN or infinity."""
    amount = _col(c)
    finite = F.abs(amount) < F.lit(float("inf"))  # NaN is larger than infinity
    bad = F.raise_error(F.concat(F.lit("amount is not finite: "), amount.cast("string"))).cast("long")
    return F.when(amount.isNull() | finite, F.round(amount * F.lit(100)).cast("long")).otherwise(bad)


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of an amount column; NULL when every value is NULL."""
    col = _col(c)
    whole = cents(col)
    return (F.sum(whole) / F.lit(100.0) + F.sum(col - whole / F.lit(100.0))).cast("double")


def zero_if_null(c: Column | str) -> Column:
    """Replace NULL by 0 without touching NaN (unlike DataFrame.fillna)."""
    return F.coalesce(_col(c), F.lit(0))
