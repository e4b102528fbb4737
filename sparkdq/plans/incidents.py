"""Incidents: unbroken stretches of dates on which a check was not passed."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkdq.functions import as_date
from sparkdq.operators.base import Check
from sparkdq.plans.gate import expected_results


def incidents(results: DataFrame, checks: Sequence[Check], start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """One row per check and longest stretch of dates in ``start..end`` without a passing row.

    A false or NULL verdict and an absent row all count as not passed. ``failed_cnt`` counts the
    dates with a false verdict, ``peak_value`` is the largest metric, and ``ongoing`` says that the
    incident reaches ``end``.
    """
    start, end = as_date(start), as_date(end)
    per_date = results.groupBy("run_date", "check_name").agg(
        F.max("check_pass").alias("passed"),
        F.min("check_pass").alias("all_passed"),
        F.max("metric_value").alias("metric_value"),
    )
    expected = expected_results(results.sparkSession, checks, start, end)
    bad = expected.join(per_date, ["run_date", "check_name"], "left").where(~F.coalesce("passed", F.lit(False)))
    # Consecutive dates minus their rank give the same day. There is one row per check and date.
    rank = F.row_number().over(Window.partitionBy("check_name").orderBy("run_date"))
    return (
        bad.withColumn("stretch", F.date_sub("run_date", rank))
        .groupBy("check_name", "severity", "stretch")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            F.count(F.lit(1)).alias("day_cnt"),
            F.count_if(~F.col("all_passed")).alias("failed_cnt"),
            F.max("metric_value").alias("peak_value"),
        )
        .drop("stretch")
        .withColumn("ongoing", F.col("last_date") == F.lit(end))
    )
