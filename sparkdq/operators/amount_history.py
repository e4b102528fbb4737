"""Amount percentiles of any range of dates, from one small stored summary per date."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdq.functions import day_of

#: Size of a date's sketch. Ranks read from merged sketches are off by about 0.1 % of the amounts.
SKETCH_SIZE = 2048
SUMMARY_SCHEMA = "amount_cnt bigint, sketch binary, txn_date date"


def amount_summaries(txns: DataFrame) -> DataFrame:
    """Per date, the number of its amounts and a quantile sketch of them in hundredths.

    Rows without an amount or a time count nowhere. A sketch is at most some 50 KB, however many
    rows its date has.
    """
    hundredths = (F.col("amount").cast("decimal(18,2)") * 100).cast("bigint")
    return (
        txns.where("amount is not null and transaction_ts is not null")
        .groupBy(day_of("transaction_ts").alias("txn_date"))
        .agg(F.count("amount").alias("amount_cnt"), F.kll_sketch_agg_bigint(hundredths, SKETCH_SIZE).alias("sketch"))
        .select("amount_cnt", "sketch", "txn_date")
    )


def write_summaries(txns: DataFrame, target: str) -> None:
    """Store the summaries of all dates in ``txns``; each replaces the one that its date had."""
    writer = amount_summaries(txns).write.partitionBy("txn_date")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(target)


def read_summaries(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(target)


def amount_percentiles(
    summaries: DataFrame, ranges: Sequence[tuple[_dt.date, _dt.date]], percentiles: Sequence[int]
) -> DataFrame:
    """``first_date, last_date, percentile, amount_cnt, amount`` for each range, both ends included.

    A range without amounts has the count 0 and NULL amounts.
    """
    spark = summaries.sparkSession
    each = F.array(*[F.struct(F.lit(a).alias("first_date"), F.lit(b).alias("last_date")) for a, b in ranges])
    covering = F.filter(each, lambda r: F.col("txn_date").between(r["first_date"], r["last_date"]))
    merged = (
        summaries.select("amount_cnt", "sketch", F.inline(covering))
        .groupBy("first_date", "last_date")
        .agg(F.sum("amount_cnt").alias("amount_cnt"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    )
    ranks = F.array(*[F.lit(p / 100) for p in percentiles])
    found = merged.select(
        "first_date", "last_date", "amount_cnt", F.kll_sketch_get_quantile_bigint("sketch", ranks).alias("found")
    )
    asked = spark.createDataFrame(list(ranges), "first_date date, last_date date")
    rows = asked.join(found, ["first_date", "last_date"], "left")
    amounts = [
        F.struct(
            F.lit(p).alias("percentile"),
            (F.get("found", F.lit(i)).cast("decimal(19,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)").alias("amount"),
        )
        for i, p in enumerate(percentiles)
    ]
    count = F.coalesce("amount_cnt", F.lit(0)).alias("amount_cnt")
    return rows.select("first_date", "last_date", count, F.inline(F.array(*amounts))).select(
        "first_date", "last_date", "percentile", "amount_cnt", "amount"
    )
