"""Column-level building blocks shared by the operators."""

from quayside.functions.dates import iso_date
from quayside.functions.numeric import cents, exact_sum, zero_if_null
from quayside.functions.text import UNICODE_SPACES, clean_text, full_name, trim_spaces

__all__ = [
    "UNICODE_SPACES",
    "cents",
    "clean_text",
    "exact_sum",
    "iso_date",
    "full_name",
    "trim_spaces",
    "zero_if_null",
]
