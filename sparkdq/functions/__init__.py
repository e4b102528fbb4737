"""Shared column expressions."""

from sparkdq.functions.exprs import (
    as_date,
    date_text,
    day_of,
    int_text,
    is_blank,
    safe_ratio,
    six_decimals,
)

__all__ = [
    "as_date",
    "date_text",
    "day_of",
    "int_text",
    "is_blank",
    "safe_ratio",
    "six_decimals",
]
