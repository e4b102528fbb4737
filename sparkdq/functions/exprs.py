"""Column expressions shared by the checks.

Everything here is a built-in Spark expression, so checks stay inside
whole-stage code generation and never call back into Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def as_date(value: _dt.date | str) -> _dt.date:
    """Accept a ``datetime.date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def day_of(col: str | Column) -> Column:
    """Calendar date of a timestamp or date column in the session time zone.

    The jobs pin the session to UTC, so this is the UTC date. A filter of the
    form ``day_of(ts) == lit(date)`` reaches the Parquet scan as a half-open
    timestamp range.
    """
    return F.to_date(col if isinstance(col, Column) else F.col(col))


def is_blank(col: str | Column) -> Column:
    """NULL or the empty string. Nothing is trimmed or case-folded: ``' '`` is present."""
    c = col if isinstance(col, Column) else F.col(col)
    return c.isNull() | (c == F.lit(""))


def int_text(col: Column) -> Column:
    """Integer-valued metric as text, e.g. ``42``."""
    return col.cast("bigint").cast(StringType())


def six_decimals(col: Column) -> Column:
    """A number printed with exactly six decimals, rounded half away from zero.

    The value goes through ``DECIMAL(24,6)``; only the text is rounded,
    the metric and the verdict keep the unrounded double.
    """
    return col.cast("decimal(24,6)").cast(StringType())


def date_text(col: Column) -> Column:
    """ISO ``YYYY-MM-DD`` text of a date."""
    return col.cast("date").cast(StringType())


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when ``den`` is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
