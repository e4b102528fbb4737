"""Who owned an account when a transaction was booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = ("transaction_id", "account_id", "customer_id", "amount", "currency", "transaction_ts")


def ownership_periods(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per account and unbroken time with the same owner.

    Columns: ``account``, ``since``, ``until`` (the start of the next period, NULL for the last),
    ``is_first``, ``owner_id``, ``owner_known`` (a row of ``customers``) and ``ambiguous``: the rows
    of one moment name different owners, a missing one being different from any other.
    """
    owner = F.col("customer_id")
    lowest, highest, named = F.min(owner), F.max(owner), F.count(owner)
    differs = F.coalesce(lowest != highest, F.lit(False)) | ((named > 0) & (named < F.count(F.lit(1))))
    versions = (
        accounts.where(F.col("account_id").isNotNull())
        .groupBy(F.col("account_id").alias("account"), F.col("updated_ts").alias("since"))
        .agg(F.when(~differs, lowest).alias("owner_id"), differs.alias("ambiguous"))
    )
    in_order = Window.partitionBy("account").orderBy("since")
    state = F.struct("owner_id", "ambiguous")
    before = F.lag(state).over(in_order)
    periods = versions.withColumns({"is_first": before.isNull(), "changed": ~before.eqNullSafe(state)})
    periods = periods.where("changed").withColumn("until", F.lead("since").over(in_order)).drop("changed")
    known = customers.select(F.col("customer_id").alias("owner_id"), F.lit(True).alias("owner_known")).distinct()
    return periods.join(known, "owner_id", "left").withColumn("owner_known", F.coalesce("owner_known", F.lit(False)))


def owners_at_the_time(txns: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Every transaction row with ``owner_id``, the ``basis`` of that answer and ``owner_known``.

    ``basis`` is ``in_force`` when the account had been recorded by then, and ``first_version`` when
    its earliest record is later and names the owner. Otherwise there is no answer: ``no_account``
    (a NULL or unknown account), ``no_time`` or ``ambiguous``.

    Versions that change nothing are merged first, so a busy account meets only its few owners. Its
    transactions are the outer side of the join, which adaptive execution can split.
    """
    rows, periods = txns.select(*COLUMNS), ownership_periods(accounts, customers)
    time, since = F.col("transaction_ts"), F.col("since")
    covers = (F.col("is_first") | (time >= since)) & (F.col("until").isNull() | (time < F.col("until")))
    covers = F.when(time.isNull(), F.col("is_first")).otherwise(covers)
    found = rows.where(F.col("account_id").isNotNull()).join(
        periods, (F.col("account_id") == F.col("account")) & covers, "left"
    )
    basis = (
        F.when(F.col("account").isNull(), "no_account")
        .when(time.isNull(), "no_time")
        .when(F.col("ambiguous"), "ambiguous")
        .when(since <= time, "in_force")
        .otherwise("first_version")
    )
    answered = F.col("basis").isin("in_force", "first_version")
    found = found.withColumn("basis", basis).select(
        *COLUMNS,
        F.when(answered, F.col("owner_id")).alias("owner_id"),
        "basis",
        (answered & F.col("owner_known")).alias("owner_known"),
    )
    # Rows without an account would meet in one task of the join.
    nobody = rows.where(F.col("account_id").isNull()).select(
        *COLUMNS,
        F.lit(None).cast(found.schema["owner_id"].dataType).alias("owner_id"),
        F.lit("no_account").alias("basis"),
        F.lit(False).alias("owner_known"),
    )
    return found.unionByName(nobody)
