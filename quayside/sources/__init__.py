"""Sources: declared schemas and readers for the raw extracts."""

from quayside.sources.extracts import (
    SchemaMismatch,
    check_schema,
    extract_path,
    read_extract,
    read_named_extract,
    stream_extract,
)
from quayside.sources import schemas

__all__ = [
    "SchemaMismatch",
    "check_schema",
    "extract_path",
    "read_extract",
    "read_named_extract",
    "schemas",
    "stream_extract",
]
