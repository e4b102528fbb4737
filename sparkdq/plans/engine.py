"""Evaluate a list of checks over run dates as one plan.

Aggregate checks that share a frame are reduced in one aggregation, so
for example the row count, key-field and hard-rule checks of the
transactions table cost one filtered scan between them. A check that does
not resolve (a missing table or column, a type error) yields rows with NULL
``check_pass`` and the error in ``details`` while the others still run.

A check can also fail only when it runs (an amount that is no number). One
plan then fails as a whole, so :func:`isolated` retries a failed job with
every check run alone and reports the failing ones the same way. Over several
run dates, only those dates get error rows on which the check really fails.
:func:`settled` does this for callers that want the rows and not a job.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from sparkdq.functions import as_date
from sparkdq.operators.base import (
    RESULTS_COLUMNS,
    RESULTS_SCHEMA,
    AggregateCheck,
    Check,
    Context,
    date_runs,
    evaluate_group,
)
from sparkdq.session import stored

T = TypeVar("T")
log = logging.getLogger(__name__)


def _context(spark, tables, start, end, only, frames) -> Context:
    start = as_date(start)
    end = as_date(end) if end is not None else start
    return Context(spark, tables, [(start, end)] if only is None else date_runs(only), frames)


def evaluate(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    start: _dt.date | str,
    end: _dt.date | str | None = None,
    only: Collection[_dt.date] | None = None,
    frames: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Labelled result rows for every check and run date in ``start..end``, or for the dates ``only``.

    ``frames`` are relations of checks that need not be derived from the tables, by their keys.
    Columns: run_date, check_name, severity, metric_name, check_pass,
    metric_value, details.
    """
    ctx = _context(spark, tables, start, end, only, frames)
    groups: dict[str, list[Check]] = {}
    for check in checks:
        key = check.frame.key if isinstance(check, AggregateCheck) else f"alone:{check.name}"
        groups.setdefault(key, []).append(check)
    parts = [part for group in groups.values() for part in _resolved(group, ctx)]
    if not parts:
        return spark.createDataFrame([], RESULTS_SCHEMA)
    return reduce(DataFrame.unionByName, parts).select(*RESULTS_COLUMNS)


def _resolved(group: list[Check], ctx: Context) -> list[DataFrame]:
    """The rows of checks that share a frame; those that do not resolve are told apart."""
    try:
        return [group[0].build(ctx) if len(group) == 1 else evaluate_group(group, ctx)]
    except Exception as exc:
        if len(group) == 1:
            return [ctx.spark.createDataFrame(_failed_rows(group[0], ctx, exc), RESULTS_SCHEMA)]
    good, parts = [], []
    for check in group:
        try:
            check.build(ctx)
            good.append(check)
        except Exception as exc:
            parts.append(check.failed(ctx, exc))
    return parts + ([evaluate_group(good, ctx)] if good else [])


def evaluate_alone(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    start: _dt.date | str,
    end: _dt.date | str | None = None,
    only: Collection[_dt.date] | None = None,
    frames: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """As :func:`evaluate`, with every check run as its own job; a failing one gives error rows.

    Only the small result rows (one per check and run date) pass through the driver.
    """
    ctx = _context(spark, tables, start, end, only, frames)
    return spark.createDataFrame([row for check in checks for row in _rows_alone(check, ctx)], RESULTS_SCHEMA)


def _rows_alone(check: Check, ctx: Context) -> list[Row]:
    try:
        return check.build(ctx).select(*RESULTS_COLUMNS).collect()
    except Exception as exc:
        return _failed_rows(check, ctx, exc)


def _failed_rows(check: Check, ctx: Context, exc: Exception) -> list[Row]:
    """The rows of a check that failed with ``exc``: the dates are halved until the faulty ones stand alone.

    A check of a whole table fails on every date alike, and so does one that lacks a table or column.
    """
    dates = ctx.dates
    unresolved = isinstance(exc, (AnalysisException, LookupError, ValueError))
    if len(dates) == 1 or not check.by_date or unresolved:
        return check.failed(ctx, exc).select(*RESULTS_COLUMNS).collect()
    middle = len(dates) // 2
    return [row for part in (dates[:middle], dates[middle:]) for row in _rows_alone(check, ctx.limited(part))]


def isolated(job: Callable[[Callable[..., DataFrame]], T]) -> T:
    """Run ``job(evaluate)``; if it fails, log why and run ``job(evaluate_alone)``.

    A failed write commits nothing, so the second attempt starts from a clean table.
    """
    try:
        return job(evaluate)
    except Exception:
        log.warning("the combined checks failed, running each alone", exc_info=True)
        return job(evaluate_alone)


def settled(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    start: _dt.date | str,
    end: _dt.date | str | None = None,
) -> DataFrame:
    """The rows of :func:`evaluate`, evaluated now and :func:`isolated`.

    They are stored in the cluster's shared folder: one small row for each check and run date.
    """
    return isolated(lambda evaluate: stored(evaluate(spark, tables, checks, start, end), "checks"))
