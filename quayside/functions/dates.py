"""Date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _digit(s: Column, pos: int) -> Column:
    ch = F.substring(s, pos, 1)
    return (ch >= F.lit("0")) & (ch <= F.lit("9"))


def iso_date(c: Column | str) -> Column:
    """Parse ISO yyyy-mm-dd text as a date; NULL stays NULL, anything else fails the job.

    A plain cast also accepts '2024', '2024-3-5', a leading space or a time suffix, so the
    text must first have the ISO shape: ten characters, dashes at positions 5 and 8, digits
    at both ends. Impossible days such as 2024-02-30 fail too, whatever the session's ANSI
    setting. This costs a fraction of a pattern-based to_date, which re-parses every string.
    """
    s = F.col(c) if isinstance(c, str) else c
    shaped = (
        (F.length(s) == 10)
        & (F.substring(s, 5, 1) == F.lit("-"))
        & (F.substring(s, 8, 1) == F.lit("-"))
        & _digit(s, 1)
        & _digit(s, 10)
    )
    bad = F.raise_error(F.concat(F.lit("order date is not ISO yyyy-mm-dd: "), s))
    parsed = s.try_cast("date")
    return F.when(s.isNull() | (shaped & parsed.isNotNull()), parsed).otherwise(bad.cast("date"))
