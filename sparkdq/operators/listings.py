"""Row-level follow-ups of the checks: which rows broke which rule.

Each listing returns the offending rows themselves (values unchanged), so
an investigator can act on a failed check. Row counts agree with the
corresponding check's metric.

Key sets are computed first on pre-aggregated keys (one row per key
value), so a key held by a large share of the rows is combined on the map
side. The offending keys are usually few: they are counted, broadcast when
they are, and the full rows are then never shuffled. Rows with a NULL key are
split off before any join, so they never pile up in the one shuffle partition
that NULL hashes to.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdq.functions import as_date, day_of, is_blank
from sparkdq.operators.checks import orphan_key_counts, small_key_set
from sparkdq.session import stored

TXN_COLUMNS = [
    "transaction_id",
    "account_id",
    "customer_id",
    "amount",
    "currency",
    "transaction_ts",
    "direction",
    "channel",
    "counterparty_name",
    "counterparty_country",
    "ingest_ts",
    "source_file",
]


def _day(df: DataFrame, col: str, run_date: _dt.date | str) -> DataFrame:
    return df.where(day_of(col) == F.lit(as_date(run_date)))


def _keys(offenders: DataFrame, key: str) -> DataFrame:
    """The offending keys, marked for broadcast when they are few enough."""
    few = small_key_set(offenders, key)
    return few if few is not None else offenders.select(key).distinct()


def matching_key(rows: DataFrame, key: str, offenders: DataFrame, flag: str) -> DataFrame:
    """``rows`` plus boolean ``flag``: the non-NULL ``key`` is among the offenders'."""
    few = small_key_set(offenders, key)
    if few is not None:
        marked = F.broadcast(few.withColumn(flag, F.lit(True)))
        return rows.join(marked, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    marked = offenders.select(key).distinct().withColumn(flag, F.lit(True))
    with_key = rows.where(F.col(key).isNotNull()).join(marked, key, "left")
    no_key = rows.where(F.col(key).isNull()).withColumn(flag, F.lit(None).cast("boolean"))
    return with_key.unionByName(no_key).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _repeated_ids(day: DataFrame) -> DataFrame:
    return (
        day.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def transaction_violation_rows(txns: DataFrame, accounts: DataFrame, run_date) -> DataFrame:
    """One row per day-scope transaction and blocking row rule it breaks, plus ``rule``.

    Rules: null_transaction_id, null_account_id, null_customer_id,
    null_amount, blank_currency, non_positive_amount,
    duplicate_transaction_id (a non-NULL id on two or more day rows) and
    orphan_account (NULL or unknown account).
    """
    day = _day(txns.select(*TXN_COLUMNS), "transaction_ts", run_date)
    dup_ids = _repeated_ids(day)
    orphan_keys = orphan_key_counts(
        day.where(F.col("account_id").isNotNull()), "account_id", accounts, "account_id", "ignore"
    )
    flagged = matching_key(day, "transaction_id", dup_ids, "__dup")
    flagged = matching_key(flagged, "account_id", orphan_keys, "__orphan")
    broken = broken_rules(
        duplicate_transaction_id=F.col("__dup"),
        orphan_account=F.col("account_id").isNull() | F.col("__orphan"),
    )
    return flagged.select(*TXN_COLUMNS, F.explode(broken).alias("rule"))


def broken_rules(**more: Column) -> Column:
    """Names of the blocking row rules that a transaction breaks, and of those of ``more`` that hold."""
    rules = {
        "null_transaction_id": F.col("transaction_id").isNull(),
        "null_account_id": F.col("account_id").isNull(),
        "null_customer_id": F.col("customer_id").isNull(),
        "null_amount": F.col("amount").isNull(),
        "blank_currency": is_blank("currency"),
        "non_positive_amount": F.coalesce(F.col("amount") <= 0, F.lit(False)),
        **more,
    }
    return F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in rules.items()]))


def judged_transactions(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """All transactions with ``reasons`` not to trust them, and ``repeated``: others share id and date.

    A reason is a broken blocking row rule, a missing time, an unknown account, or
    ``conflicting_rows``: another row has the same id on the same date but differs in some column.
    Only rows that share id and date are compared, so the others are never shuffled whole. The keys to
    mark are stored: they are counted before they are joined, and found once for both.
    """
    day = day_of("transaction_ts")
    slot = F.when(F.col("transaction_id").isNotNull() & day.isNotNull(), F.struct("transaction_id", day.alias("day")))
    rows = txns.select(*TXN_COLUMNS, slot.alias("slot"))

    def shared(of: DataFrame) -> DataFrame:
        return of.where("slot is not null").groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1")

    rows = matching_key(rows, "slot", stored(shared(rows).select("slot"), "repeated"), "repeated")
    versions = rows.where("repeated").select(*TXN_COLUMNS, "slot").distinct()
    rows = matching_key(rows, "slot", stored(shared(versions).select("slot"), "differs"), "differs")
    unknown = orphan_key_counts(txns, "account_id", accounts, "account_id", "ignore")
    rows = matching_key(rows, "account_id", stored(unknown.select("account_id"), "unknown_accounts"), "unknown_account")
    reasons = broken_rules(
        null_transaction_ts=F.col("transaction_ts").isNull(),
        conflicting_rows=F.col("differs"),
        orphan_account=F.col("unknown_account"),
    )
    return rows.select(*TXN_COLUMNS, "repeated", reasons.alias("reasons"))


def duplicate_transaction_ids(txns: DataFrame, run_date) -> DataFrame:
    """Ids held by two or more day-scope rows, with row and distinct-row counts and time span."""
    day = _day(txns.select(*TXN_COLUMNS), "transaction_ts", run_date)
    repeated = day.join(_keys(_repeated_ids(day), "transaction_id"), "transaction_id", "left_semi")
    return repeated.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("row_cnt"),
        F.count_distinct(F.struct(*TXN_COLUMNS)).alias("distinct_row_cnt"),
        F.min("transaction_ts").alias("first_ts"),
        F.max("transaction_ts").alias("last_ts"),
    )


def orphan_transactions(txns: DataFrame, accounts: DataFrame, run_date) -> DataFrame:
    """Day-scope transactions whose account is NULL or matches no account."""
    cols = ["transaction_id", "account_id", "customer_id", "amount", "currency", "transaction_ts"]
    day = _day(txns.select(*cols), "transaction_ts", run_date)
    keyed = day.where(F.col("account_id").isNotNull())
    orphan_keys = orphan_key_counts(keyed, "account_id", accounts, "account_id", "ignore")
    return keyed.join(_keys(orphan_keys, "account_id"), "account_id", "left_semi").select(*cols).unionByName(
        day.where(F.col("account_id").isNull())
    )


def orphan_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Account rows whose owner is NULL (``null_customer``) or unknown (``unknown_customer``)."""
    cols = ["account_id", "customer_id", "status"]
    rows = accounts.select(*cols)
    null_owner = rows.where(F.col("customer_id").isNull()).withColumn("reason", F.lit("null_customer"))
    unknown = (
        rows.where(F.col("customer_id").isNotNull())
        .join(customers.select("customer_id"), "customer_id", "left_anti")
        .select(*cols)
        .withColumn("reason", F.lit("unknown_customer"))
    )
    return null_owner.unionByName(unknown)


def orphan_alerts(alerts: DataFrame, txns: DataFrame, run_date) -> DataFrame:
    """Day-scope alerts whose non-NULL transaction id matches no transaction of any date."""
    cols = ["alert_id", "transaction_id", "alert_ts", "rule_code"]
    day = _day(alerts.select(*cols), "alert_ts", run_date).where(F.col("transaction_id").isNotNull())
    orphan_keys = orphan_key_counts(day, "transaction_id", txns, "transaction_id", "ignore", narrow_parent=True)
    return day.join(_keys(orphan_keys, "transaction_id"), "transaction_id", "left_semi").select(*cols)


def closed_cases_missing_reason(cases: DataFrame) -> DataFrame:
    """Cases with status exactly ``closed`` and a NULL or empty closing reason."""
    return cases.where((F.col("status") == "closed") & is_blank("closing_reason")).select(
        "case_id", "status", "closing_reason", "opened_ts", "closed_ts"
    )


def kyc_missing_customers(customers: DataFrame) -> DataFrame:
    """Customers whose know-your-customer status is NULL or empty."""
    return customers.where(is_blank("kyc_status")).select("customer_id", "kyc_status", "country")


def sanctions_incomplete_entries(sanctions: DataFrame) -> DataFrame:
    """Sanctions rows lacking a name or a country; ``missing`` names which (or ``both``)."""
    name, country = is_blank("entity_name"), is_blank("country")
    missing = F.when(name & country, "both").when(name, "entity_name").otherwise("country")
    return sanctions.where(name | country).select(
        "entry_id", "load_date", "entity_name", "country", missing.alias("missing")
    )
