"""Whole runs: the daily job and a backfill over a date range.

A run reads the six tables with their declared schemas (rejecting a table
that lacks a needed column before any check runs), evaluates the suite as
one plan, replaces the run dates' partitions of the results table, and
gates over the rows just recorded. If the combined plan fails at run time,
the checks are run one by one and a failing one is recorded with a NULL
verdict, which blocks the date when the check is blocking.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdq.functions import as_date
from sparkdq.operators.base import Check
from sparkdq.plans.aml import aml_suite
from sparkdq.plans.engine import isolated
from sparkdq.plans.gate import gate, settle
from sparkdq.plans.sink import read_results, write_results
from sparkdq.session import use_utc
from sparkdq.sources import Source, load_all, require_valid


def record_range(
    spark: SparkSession,
    source: Source,
    start,
    end,
    target: str,
    checks: Sequence[Check] | None = None,
    on_block: str = "raise",
) -> DataFrame:
    """Evaluate, record and gate every run date of ``start..end`` in one job.

    Returns one verdict row per date. With ``on_block="raise"`` a blocked
    date raises :class:`~sparkdq.plans.gate.GateFailed` after the results
    are recorded; ``"return"`` only returns the verdicts.
    """
    use_utc(spark)
    start, end = as_date(start), as_date(end)
    checks = list(checks or aml_suite())
    require_valid(spark, source)
    tables = load_all(spark, source, columns="present")
    isolated(lambda evaluate: write_results(evaluate(spark, tables, checks, start, end), target))
    recorded = read_results(spark, target).where(F.col("run_date").between(F.lit(start), F.lit(end)))
    return settle(gate(recorded, checks, start, end), on_block)


def daily_run(
    spark: SparkSession,
    source: Source,
    run_date: _dt.date | str,
    target: str,
    checks: Sequence[Check] | None = None,
    on_block: str = "raise",
) -> DataFrame:
    """The daily job for one run date; see :func:`record_range`."""
    return record_range(spark, source, run_date, run_date, target, checks, on_block)
