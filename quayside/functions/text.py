"""Text normalisation expressed with built-in Spark functions (JVM side, codegen'd)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: the ASCII space and the Unicode space separators
# U+00A0, U+1680, U+2000 to U+200A, U+202F, U+205F and U+3000. Tabs and newlines are kept.
UNICODE_SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing spaces (see UNICODE_SPACES); NULL stays NULL."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACES))


def clean_text(c: Column | str) -> Column:
    """Lower-case (Unicode case mapping), then trim spaces."""
    return trim_spaces(F.lower(_col(c)))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; a NULL name counts as empty ('Ada' + NULL -> 'Ada ')."""
    return F.concat_ws("", _col(first), F.lit(" "), _col(last))
