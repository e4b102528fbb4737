"""All six tables judged together, so that what is published fits together."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdq.functions import is_blank
from sparkdq.operators.checks import orphan_key_counts
from sparkdq.operators.listings import TXN_COLUMNS, judged_transactions, matching_key
from sparkdq.session import stored

#: The reason of a row without errors whose parents are all held back.
ORPHANED = "parent_not_published"


def judged_estate(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table without surplus copies, with ``row_cnt`` (its equal rows) and ``reasons`` to hold a row back.

    Parents are judged before their children, and each result is stored, as the next ones need it.
    A link is broken when it names no row at all (an error), or only rows that are held back.
    """
    judged = {
        name: stored(_counted(tables[name]).withColumn("reasons", _reasons({})), name)
        for name in ("customers", "sanctions_list")
    }
    closed = {"closed_without_reason": (F.col("status") == "closed") & is_blank("closing_reason")}
    judged["cases"] = stored(_counted(tables["cases"]).withColumn("reasons", _reasons(closed)), "cases")

    unknown = _orphan_keys(tables["accounts"], "customer_id", tables["customers"])
    accounts = matching_key(_counted(tables["accounts"]), "customer_id", unknown, "unknown")
    errors = {"null_customer": F.col("customer_id").isNull(), "unknown_customer": F.col("unknown")}
    judged["accounts"] = stored(accounts.withColumn("reasons", _reasons(errors)).drop("unknown"), "accounts")

    txns = judged_transactions(tables["txns"], tables["accounts"])
    # Only rows that share id and date, or lack one of them, can have copies.
    alone = ~F.col("repeated") & F.col("transaction_id").isNotNull() & F.col("transaction_ts").isNotNull()
    single = txns.where(alone).select(*TXN_COLUMNS, "reasons", F.lit(1).cast("long").alias("row_cnt"))
    txns = single.unionByName(_counted(txns.where(~alone).select(*TXN_COLUMNS, "reasons")))
    held_back = _orphan_keys(tables["txns"], "account_id", accepted(judged["accounts"]))
    judged["txns"] = stored(_orphaned(txns, "account_id", held_back), "txns")

    unknown = _orphan_keys(tables["alerts"], "transaction_id", tables["txns"])
    alerts = matching_key(_counted(tables["alerts"]), "transaction_id", unknown, "unknown")
    alerts = alerts.withColumn("reasons", _reasons({"unknown_transaction": F.col("unknown")})).drop("unknown")
    held_back = _orphan_keys(tables["alerts"], "transaction_id", accepted(judged["txns"]))
    judged["alerts"] = stored(_orphaned(alerts, "transaction_id", held_back), "alerts")
    return judged


def accepted(judged: DataFrame) -> DataFrame:
    return judged.where(F.size("reasons") == 0)


def estate_losses(judged: DataFrame) -> DataFrame:
    """One row: ``input_cnt, copy_cnt, error_cnt, orphaned_cnt, published_cnt`` of a judged table."""
    orphaned = F.array_contains("reasons", ORPHANED)
    total = F.coalesce(F.sum("row_cnt"), F.lit(0))
    return judged.agg(
        total.alias("input_cnt"),
        (total - F.count(F.lit(1))).alias("copy_cnt"),
        F.count_if((F.size("reasons") > 0) & ~orphaned).alias("error_cnt"),
        F.count_if(orphaned).alias("orphaned_cnt"),
        F.count_if(F.size("reasons") == 0).alias("published_cnt"),
    )


def _counted(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("row_cnt"))


def _reasons(errors: Mapping[str, Column]) -> Column:
    found = [F.when(holds, F.lit(name)) for name, holds in errors.items()]
    return F.array_compact(F.array(*found, F.lit(None).cast("string")))


def _orphan_keys(table: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    """The values of ``key`` that no parent has, found once: they are counted before they are joined.

    They come from the table as it is loaded, which is cheaper to read than its judged rows.
    """
    return stored(orphan_key_counts(table, key, parents, key, "ignore").select(key), f"orphans-{key}")


def _orphaned(rows: DataFrame, key: str, held_back: DataFrame) -> DataFrame:
    rows = matching_key(rows, key, held_back, "held_back")
    orphaned = (F.size("reasons") == 0) & F.col("held_back")
    return rows.withColumn("reasons", F.when(orphaned, F.array(F.lit(ORPHANED))).otherwise(F.col("reasons"))).drop(
        "held_back"
    )
