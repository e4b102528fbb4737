"""The gate: one pass-or-block verdict per run date.

The gate fails closed. For each blocking check it takes the check's worst
row for the date (false, then NULL, then true): false counts as failed,
NULL as unknown and no row at all as missing, and any of the three blocks.
Advisory checks that are not true, absent ones included, are counted in
``warn_cnt`` and never block.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdq.functions import as_date
from sparkdq.operators.base import FAIL, WARN, Check


class GateFailed(RuntimeError):
    """Raised by :func:`enforce` when a run date is blocked."""

    def __init__(self, verdicts: list[dict]):
        self.verdicts = verdicts
        blocked = [v for v in verdicts if not v["gate_pass"]]
        text = "; ".join(f"{v['run_date']}: {v['blocking_checks']}" for v in blocked)
        super().__init__(f"data-quality gate blocked {len(blocked)} run date(s): {text}")


def expected_results(spark: SparkSession, checks: Sequence[Check], start: _dt.date, end: _dt.date) -> DataFrame:
    """``run_date, check_name, severity`` for every check on every date of ``start..end``."""
    named = [F.struct(F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity")) for c in checks]
    dates = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("run_date")
    return spark.range(1).select(dates).select("run_date", F.inline(F.array(*named)))


def gate(
    results: DataFrame,
    checks: Sequence[Check],
    start: _dt.date | str,
    end: _dt.date | str | None = None,
) -> DataFrame:
    """Verdict rows for every run date in ``start..end`` from recorded result rows.

    ``results`` holds rows labelled like the suite (possibly several per
    check and date after appends, and rows of other dates).
    """
    start = as_date(start)
    end = as_date(end) if end is not None else start
    spark = results.sparkSession
    frame = expected_results(spark, checks, start, end)
    rank = (
        F.when(F.col("check_pass") == F.lit(False), 0)
        .when(F.col("check_pass").isNull(), 1)
        .otherwise(2)
    )
    worst = (
        results.where(F.col("run_date").between(F.lit(start), F.lit(end)))
        .groupBy("run_date", "check_name")
        .agg(F.min(rank).alias("worst"))
    )
    joined = frame.join(worst, ["run_date", "check_name"], "left")
    is_fail = F.col("severity") == FAIL
    failed = is_fail & (F.col("worst") == 0)
    unknown = is_fail & (F.col("worst") == 1)
    missing = is_fail & F.col("worst").isNull()
    warn = (F.col("severity") == WARN) & (F.col("worst").isNull() | (F.col("worst") < 2))
    blocking = F.when(failed | unknown | missing, F.col("check_name"))
    out = joined.groupBy("run_date").agg(
        F.count_if(failed).alias("failed_cnt"),
        F.count_if(unknown).alias("unknown_cnt"),
        F.count_if(missing).alias("missing_cnt"),
        F.count_if(warn).alias("warn_cnt"),
        F.array_join(F.array_sort(F.collect_list(blocking)), ",").alias("blocking_checks"),
    )
    return out.select(
        "run_date",
        ((F.col("failed_cnt") + F.col("unknown_cnt") + F.col("missing_cnt")) == 0).alias("gate_pass"),
        "failed_cnt",
        "unknown_cnt",
        "missing_cnt",
        "warn_cnt",
        "blocking_checks",
    )


def enforce(verdicts: DataFrame) -> list[dict]:
    """Collect the verdict rows (one per date) and raise :class:`GateFailed` if any blocks."""
    rows = [r.asDict() for r in verdicts.orderBy("run_date").collect()]
    if any(not r["gate_pass"] for r in rows):
        raise GateFailed(rows)
    return rows


def settle(verdicts: DataFrame, on_block: str) -> DataFrame:
    """The verdicts; with ``on_block="raise"`` a blocked date raises, with ``"return"`` it does not."""
    if on_block == "raise":
        enforce(verdicts)
    elif on_block != "return":
        raise ValueError("on_block must be 'raise' or 'return'")
    return verdicts
