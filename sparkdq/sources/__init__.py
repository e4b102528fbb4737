"""Input tables: declared schemas, loading, day slices and validation."""

from sparkdq.sources.tables import (
    FULL,
    REQUIRED,
    TABLES,
    SchemaError,
    Source,
    conform,
    load,
    load_all,
    raw_table,
    require_valid,
    validate,
)

__all__ = [
    "FULL",
    "REQUIRED",
    "TABLES",
    "SchemaError",
    "Source",
    "conform",
    "load",
    "load_all",
    "raw_table",
    "require_valid",
    "validate",
]
