"""Following records across tables and loads: alerts to their customers, sanctions loads to the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkdq.operators.checks import small_key_set


def alert_subjects(alerts: DataFrame, txns: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per alert: how many customers its transaction leads to, and where the trail breaks.

    The trail goes from the alert's transaction to its account and on to the account's owner, through
    every row that shares an id. ``broken_at`` is the first table with no match (``txns``,
    ``accounts`` or ``customers``), NULL when a customer is reached. Each transaction is followed
    once, however many alerts point at it.
    """
    fired = alerts.select("alert_id", "transaction_id", "alert_ts").dropDuplicates(["alert_id"])
    booked = txns.select("transaction_id", "account_id")
    wanted = small_key_set(fired, "transaction_id")
    booked = booked.join(
        wanted if wanted is not None else fired.select("transaction_id"), "transaction_id", "left_semi"
    ).distinct()
    owned = accounts.select("account_id", "customer_id", F.lit(True).alias("has_account")).distinct()
    known = customers.select("customer_id", F.col("customer_id").alias("known_customer"))
    trails = (
        booked.join(owned, "account_id", "left")
        .join(known, "customer_id", "left")
        .groupBy("transaction_id")
        .agg(
            F.count("has_account").alias("account_cnt"),
            F.count_distinct("known_customer").alias("customer_cnt"),
        )
    )
    broken_at = (
        F.when(F.col("account_cnt").isNull(), "txns")
        .when(F.col("account_cnt") == 0, "accounts")
        .when(F.col("customer_cnt") == 0, "customers")
    )
    return fired.join(trails, "transaction_id", "left").select(
        "alert_id",
        "transaction_id",
        "alert_ts",
        broken_at.alias("broken_at"),
        F.coalesce("customer_cnt", F.lit(0)).cast("bigint").alias("customer_cnt"),
    )


def sanctions_load_changes(sanctions: DataFrame) -> DataFrame:
    """Per load and list: its entries, and those added, removed or changed since the load before.

    A load is all rows of one date, and the load before it may hold other lists. An entry has changed
    when its set of names and countries has. On the first load everything is added.
    """
    rows = sanctions.where("load_date is not null")
    # one row per load
    before = F.lag("load_date").over(Window.orderBy("load_date"))
    loads = rows.select("load_date").distinct().withColumn("previous_load_date", before)
    key = ["load_date", "list_source", "entry_id"]
    fields = F.array_sort(F.collect_set(F.struct("entity_name", "country")))
    new = rows.groupBy(key).agg(fields.alias("new"))
    old = (
        new.withColumnsRenamed({"load_date": "previous_load_date", "new": "old"})
        .join(loads, "previous_load_date")
        .select(*key, "old")
    )
    has_new, has_old = F.col("new").isNotNull(), F.col("old").isNotNull()
    return (
        new.join(old, key, "full")
        .groupBy("load_date", "list_source")
        .agg(
            F.count("new").alias("entry_cnt"),
            F.count_if(has_new & ~has_old).alias("added_cnt"),
            F.count_if(has_old & ~has_new).alias("removed_cnt"),
            F.count_if(F.col("new") != F.col("old")).alias("changed_cnt"),
        )
        .join(loads, "load_date")
        .select(
            "load_date", "list_source", "previous_load_date", "entry_cnt", "added_cnt", "removed_cnt", "changed_cnt"
        )
    )
