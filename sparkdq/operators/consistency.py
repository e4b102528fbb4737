"""Consistency and arrival profiles beyond the suite's checks.

These follow up on properties of the raw estate that the suite's checks
only see indirectly: accounts re-sent in several versions, transactions
booked for a customer other than the account's owner, rows landing days
after they happened, clocks running ahead of the landing time, which
landing batch brought bad rows, and the daily series of large wires a
large-value review reads.

Every reduction is an aggregate Spark combines on the map side, so a key
holding a large share of the rows (a settlement account, one big landing
batch) is pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdq.functions import as_date, day_of, is_blank, safe_ratio

ACCOUNT_VERSION = ("updated_ts", "customer_id", "account_type", "status", "opened_date")


def latest_accounts(accounts: DataFrame) -> DataFrame:
    """One row per account id: its newest version by ``updated_ts``.

    Versions with the same ``updated_ts`` are ordered by owner, type,
    status and opening date (a NULL ranks lowest), so the pick does not
    depend on file order. ``row_cnt`` counts the rows of the account,
    re-sent copies included. Rows with a NULL id are left out.
    """
    newest = F.max(F.struct(*ACCOUNT_VERSION)).alias("v")
    return (
        accounts.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(newest, F.count(F.lit(1)).alias("row_cnt"))
        .select("account_id", *[F.col(f"v.{c}").alias(c) for c in ACCOUNT_VERSION[1:]], "v.updated_ts", "row_cnt")
    )


def customer_mismatch_pairs(txns: DataFrame, accounts: DataFrame, run_date) -> DataFrame:
    """Run-date transactions booked for a customer other than the account's owner on that date.

    The owner is that of the account's newest version dated up to the run date.
    One row per (account, owner, stated customer) with the number of
    movements, their total amount and time span. Transactions with a NULL
    account or customer, or whose account is unknown or has no owner, are
    out of scope (the key checks report those). The day's movements are
    first reduced to one row per (account, stated customer), so an account
    booking a large share of the day costs one row per customer it serves.
    """
    d = F.lit(as_date(run_date))
    pairs = (
        txns.where((day_of("transaction_ts") == d) & F.col("account_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("account_id", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("txn_cnt"),
            F.sum("amount").alias("total_amount"),
            F.min("transaction_ts").alias("first_ts"),
            F.max("transaction_ts").alias("last_ts"),
        )
    )
    owners = latest_accounts(accounts.where(day_of("updated_ts") <= d)).select(
        "account_id", F.col("customer_id").alias("owner_customer_id")
    ).where(F.col("owner_customer_id").isNotNull())
    return (
        pairs.join(owners, "account_id", "inner")
        .where(F.col("owner_customer_id") != F.col("customer_id"))
        .select(
            d.alias("run_date"),
            "account_id",
            "owner_customer_id",
            "customer_id",
            "txn_cnt",
            "total_amount",
            "first_ts",
            "last_ts",
        )
    )


def late_arrival_profile(txns: DataFrame) -> DataFrame:
    """Per UTC transaction date: rows, rows landing on a later date, rows landing earlier.

    ``lag_days`` of a row is its landing date minus its transaction date.
    ``late_cnt`` counts lag > 0, ``early_cnt`` lag < 0 (a clock ahead of the
    landing system), ``late_rate`` is ``late_cnt / row_cnt``, and
    ``max_lag_days`` the largest lag of the date. This says how many days
    back a daily run has to look to see a day complete. Rows with a NULL
    transaction or landing time are left out.
    """
    lag = F.datediff(day_of("ingest_ts"), day_of("transaction_ts"))
    return (
        txns.where(F.col("transaction_ts").isNotNull() & F.col("ingest_ts").isNotNull())
        .select(day_of("transaction_ts").alias("dt"), lag.alias("lag_days"))
        .groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("row_cnt"),
            F.count_if(F.col("lag_days") > 0).alias("late_cnt"),
            F.count_if(F.col("lag_days") < 0).alias("early_cnt"),
            F.max("lag_days").alias("max_lag_days"),
        )
        .select(
            "dt",
            "row_cnt",
            "late_cnt",
            "early_cnt",
            safe_ratio(F.col("late_cnt"), F.col("row_cnt")).alias("late_rate"),
            "max_lag_days",
        )
    )


def clock_skew_transactions(txns: DataFrame) -> DataFrame:
    """Transactions dated after the moment they landed: a movement cannot postdate its record.

    ``skew_hours`` is how far the transaction time lies after the landing
    time, in hours.
    """
    skew = (F.unix_micros("transaction_ts") - F.unix_micros("ingest_ts")) / F.lit(3_600_000_000.0)
    return txns.where(F.col("transaction_ts") > F.col("ingest_ts")).select(
        "transaction_id",
        "account_id",
        "transaction_ts",
        "ingest_ts",
        "source_file",
        skew.alias("skew_hours"),
    )


def landing_batch_profile(txns: DataFrame) -> DataFrame:
    """Per landing batch (``source_file``): rows, rows breaking a blocking row rule, time spans.

    ``bad_row_cnt`` counts rows with a NULL transaction id, account,
    customer, amount or time, a NULL or empty currency, or an amount at or
    below zero; each row once however many rules it breaks.
    """
    bad = (
        F.col("transaction_id").isNull()
        | F.col("account_id").isNull()
        | F.col("customer_id").isNull()
        | F.col("amount").isNull()
        | F.col("transaction_ts").isNull()
        | is_blank("currency")
        | F.coalesce(F.col("amount") <= 0, F.lit(False))
    )
    return txns.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_cnt"),
        F.count_if(bad).alias("bad_row_cnt"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
        F.min("transaction_ts").alias("min_transaction_ts"),
        F.max("transaction_ts").alias("max_transaction_ts"),
    )


# Amount from which a wire counts as large, in units of its own currency.
LARGE_WIRE_AMOUNT = 10_000


def large_wire_daily_profile(txns: DataFrame, threshold: float = LARGE_WIRE_AMOUNT) -> DataFrame:
    """Per UTC date and currency: wires, wires of at least ``threshold``, their total and the largest.

    Currency codes are compared trimmed and upper-cased (``' usd'`` is
    ``USD``); a blank code becomes NULL. Amounts are not converted, so each
    currency has its own row. Wires with a NULL time are left out; dates
    without wires have no rows.
    """
    code = F.upper(F.trim(F.col("currency")))
    code = F.when(code == F.lit(""), F.lit(None)).otherwise(code)
    large = F.col("amount") >= F.lit(threshold)
    return (
        txns.where((F.col("channel") == F.lit("wire")) & F.col("transaction_ts").isNotNull())
        .select(day_of("transaction_ts").alias("dt"), code.alias("currency"), "amount")
        .groupBy("dt", "currency")
        .agg(
            F.count(F.lit(1)).alias("wire_cnt"),
            F.count_if(large).alias("large_wire_cnt"),
            F.sum(F.when(large, F.col("amount"))).alias("large_wire_amount"),
            F.max("amount").alias("max_wire_amount"),
        )
    )
