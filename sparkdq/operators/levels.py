"""Lasting changes in the daily volume of transactions."""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkdq.functions import day_of

#: Consecutive dates that a level lasts at least.
SHORTEST = 7


def cut_into_levels(counts: Sequence[int], shortest: int = SHORTEST) -> list[int]:
    """Where the levels of a series end, at the least total cost.

    A level costs the squared distances of its counts from their mean, and a cut ``2 * ln(n)`` times
    the variance of all n counts. Ties go to fewer, then to earlier cuts. A series shorter than two
    levels stays whole. Costs are whole numbers in units of ``1 / lcm(1..n)``, so ties are exact.
    """
    n = len(counts)
    sums = list(accumulate(counts, initial=0))
    unit = math.lcm(*range(1, n + 1))
    spread = n * sum(c * c for c in counts) - sums[n] ** 2
    per_cut = round(Fraction(2 * math.log(n)) * spread * unit / n**2)
    # The squares of the counts are in every solution, so only the part that differs is compared.
    best = {n: (-per_cut, -1, n)}
    for i in range(n - min(shortest, n), -1, -1):
        ends = (j for j in range(i + min(shortest, n), n + 1) if j in best)
        best[i] = min(
            (best[j][0] + per_cut - (sums[j] - sums[i]) ** 2 * (unit // (j - i)), best[j][1] + 1, j) for j in ends
        )
    found = [best[0][2]]
    while found[-1] < n:
        found.append(best[found[-1]][2])
    return found


def volume_levels(txns: DataFrame, start: _dt.date, end: _dt.date, shortest: int = SHORTEST) -> DataFrame:
    """The levels of daily volume per channel and landing source from ``start`` to ``end``.

    A landing source is the folder of ``source_file``, ``''`` without one. ``change_ratio`` compares
    a level's mean with the one before; it is NULL for the first level and after a mean of 0. Rows
    are counted first, so a series reaches its task as one number per date.
    """
    days = (end - start).days + 1
    day = day_of("transaction_ts")
    counts = (
        txns.where(day.between(F.lit(start), F.lit(end)))
        .groupBy(
            "channel",
            F.regexp_extract("source_file", "(?s)^(.*)/", 1).alias("source"),
            F.date_diff(day, F.lit(start)).alias("day"),
        )
        .agg(F.count(F.lit(1)).alias("row_cnt"))
    )

    def levels(series: pd.DataFrame) -> pd.DataFrame:
        daily = [0] * days
        for at, count in zip(series["day"].tolist(), series["row_cnt"].tolist()):
            daily[at] = count
        ends = cut_into_levels(daily, shortest)
        begins = [0, *ends[:-1]]
        return pd.DataFrame(
            {
                "channel": series["channel"].iloc[0],
                "source": series["source"].iloc[0],
                "begin": begins,
                "end": ends,
                "mean_cnt": [sum(daily[a:b]) / (b - a) for a, b in zip(begins, ends)],
            }
        )

    found = counts.groupBy("channel", "source").applyInPandas(
        levels, "channel string, source string, begin int, end int, mean_cnt double"
    )
    before = F.lag("mean_cnt").over(Window.partitionBy("channel", "source").orderBy("begin"))
    return found.select(
        "channel",
        "source",
        F.date_add(F.lit(start), F.col("begin")).alias("first_date"),
        F.date_add(F.lit(start), F.col("end") - 1).alias("last_date"),
        "mean_cnt",
        (F.try_divide("mean_cnt", before) - 1).alias("change_ratio"),
    )
