"""Reading the extract and storing results."""

from cohortflow.sources.schemas import SCHEMAS, TABLES
from cohortflow.sources.tables import (
    SchemaMismatch,
    Sources,
    check_schema,
    load_sources,
    scan_table,
    sources_from_frames,
    table_location,
)

__all__ = [
    "SCHEMAS",
    "TABLES",
    "SchemaMismatch",
    "Sources",
    "check_schema",
    "load_sources",
    "scan_table",
    "sources_from_frames",
    "table_location",
]
