"""Movements that were sent again under a new id within minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkdq.session import stored

#: What two rows must agree in to be the same movement; NULL agrees with NULL.
ALIKE = (
    "account_id",
    "customer_id",
    "amount",
    "currency",
    "direction",
    "channel",
    "counterparty_name",
    "counterparty_country",
)
#: A stretch of time that is searched at once, in longest gaps.
STRETCH = 72


def resent_transactions(txns: DataFrame, minutes: int = 5) -> DataFrame:
    """The rows of groups of alike movements with different ids, each at most ``minutes`` after another.

    A row joins the group of the alike row before it when no more than ``minutes`` lie between them,
    so a group may last longer. Groups of one id, mere replays, are left out, and so are rows without
    an id or a time. Adds ``original_id`` (the earliest row's id, the smallest on ties), ``first_ts``
    and ``id_cnt``, the distinct ids of the group.

    Even a movement that repeats all the time is spread over tasks: rows are first grouped inside
    stretches of time. Only what is resent there, or lies near an edge, is stored and goes on, and
    runs that continue in the next stretch are then joined.
    """
    gap = minutes * 60 * 1_000_000
    size = gap * STRETCH
    at, begin, end = F.col("at"), F.col("begin"), F.col("end")
    rows = txns.where("transaction_id is not null and transaction_ts is not null").select(
        "transaction_id",
        "account_id",
        "amount",
        "currency",
        "transaction_ts",
        # JSON leaves out NULLs and quotes texts, so only equal rows have the same digest.
        F.unhex(F.sha2(F.to_json(F.struct(*ALIKE)), 256)).alias("alike"),
        F.unix_micros("transaction_ts").alias("at"),
    )
    rows = rows.withColumn("stretch", F.floor(at / size))

    in_order = Window.partitionBy("alike", "stretch").orderBy("at")
    rows = rows.withColumn("begin", _opens(at, F.lag(at).over(in_order), gap))
    rows = rows.withColumn("begin", F.max(begin).over(in_order))
    run = Window.partitionBy("alike", "stretch", "begin")
    rows = rows.withColumns(
        {
            "end": F.max(at).over(run),
            "resent": F.min("transaction_id").over(run) != F.max("transaction_id").over(run),
        }
    )
    edge = (begin - F.col("stretch") * size <= gap) | ((F.col("stretch") + 1) * size - end <= gap)
    rows = stored(rows.where(F.col("resent") | edge).drop("at", "stretch", "resent"), "resent")

    # Runs of one movement are more than the gap apart inside a stretch, so there are few of them.
    runs = rows.groupBy("alike", "begin").agg(F.max(end).alias("end"))
    in_order = Window.partitionBy("alike").orderBy("begin")
    runs = runs.withColumn("first", _opens(begin, F.lag(end).over(in_order), gap))
    runs = runs.withColumn("first", F.max("first").over(in_order)).drop("end")
    rows = rows.join(runs, ["alike", "begin"])
    groups = rows.groupBy("alike", "first").agg(
        F.min(F.struct("transaction_ts", "transaction_id")).alias("original"),
        F.count_distinct("transaction_id").alias("id_cnt"),
    )
    return rows.join(groups.where("id_cnt > 1"), ["alike", "first"]).select(
        "transaction_id",
        "account_id",
        "amount",
        "currency",
        "transaction_ts",
        F.col("original.transaction_id").alias("original_id"),
        F.col("original.transaction_ts").alias("first_ts"),
        "id_cnt",
    )


def _opens(time, before, gap: int):
    """``time`` where it is the first or more than ``gap`` after the time before, else NULL."""
    return F.when(F.coalesce(time - before > gap, F.lit(True)), time)
