"""The anti-money-laundering suite: sixteen checks as configuration.

Eleven are blocking (``FAIL``) and five advisory (``WARN``). Check names,
metric names and the ``details`` texts are fixed labels that downstream
consumers of the results table match on, so they are spelled out here
exactly.

Table names are the logical names of :mod:`sparkdq.sources`: ``txns``
(transactions), ``accounts``, ``customers``, ``alerts``, ``cases`` and
``sanctions_list``.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkdq.functions import is_blank
from sparkdq.operators.base import FAIL, WARN, Check
from sparkdq.operators.checks import (
    foreign_key,
    freshness,
    missing_rate,
    not_null,
    quantile_bound,
    row_count,
    rules,
    unique,
    volume_anomaly,
)

TXN_KEYS = ("transaction_id", "account_id", "customer_id", "amount", "currency", "transaction_ts")


def blocking_checks() -> list[Check]:
    return [
        freshness(
            "general__freshness_transactions", FAIL, "freshness_ok", "txns", "transaction_ts", 0,
            details="max_dt={max_dt}, run_date={run_date}, lag_days={metric}",
        ),
        row_count(
            "general__rowcount_today_transactions", FAIL, "today_rowcount", "txns", "transaction_ts",
            details="today_cnt={metric}, run_date={run_date}",
        ),
        not_null(
            "general__not_null_transactions_keys", FAIL, "null_key_fields_cnt", "txns", TXN_KEYS,
            blank_cols=("currency",), day_col="transaction_ts",
        ),
        unique(
            "general__unique_transaction_id", FAIL, "dup_transaction_id_cnt", "txns", "transaction_id",
            day_col="transaction_ts",
        ),
        foreign_key(
            "general__fk_transactions_to_accounts", FAIL, "orphan_txn_account_cnt",
            "txns", "account_id", "accounts", "account_id", nulls="violate", day_col="transaction_ts",
            details="orphan_txn_account_cnt={metric}",
        ),
        not_null(
            "general__not_null_accounts_customer_id", FAIL, "null_account_customer_cnt", "accounts",
            ("customer_id",), details="null_accounts_customer_id_cnt={metric}",
        ),
        foreign_key(
            "general__fk_accounts_to_customers", FAIL, "orphan_account_customer_cnt",
            "accounts", "customer_id", "customers", "customer_id", nulls="violate",
            details="bad_accounts_customer_fk_cnt={metric}",
        ),
        freshness(
            "aml__sanctions_freshness", FAIL, "sanctions_fresh_ok", "sanctions_list", "load_date", 2,
            details="max_load_dt={max_dt}, lag_days={metric}, allowed_lag_days<=2",
        ),
        rules(
            "aml__transaction_amount_currency_hard_rules", FAIL, "hard_rule_bad_cnt", "txns",
            {
                "non_positive_amt_cnt": F.col("amount") <= 0,
                "missing_ccy_cnt": is_blank("currency"),
            },
            day_col="transaction_ts",
        ),
        foreign_key(
            "aml__alert_must_link_transaction", FAIL, "orphan_alert_txn_cnt",
            "alerts", "transaction_id", "txns", "transaction_id", nulls="ignore", day_col="alert_ts",
            narrow_parent=True, details="orphan_alert_txn_cnt={metric}",
        ),
        rules(
            "aml__case_closed_must_have_reason", FAIL, "closed_missing_reason_cnt", "cases",
            {"closed_missing_reason_cnt": (F.col("status") == "closed") & is_blank("closing_reason")},
            details="closed_missing_reason_cnt={metric}",
        ),
    ]


def advisory_checks(exact_quantile: bool = True) -> list[Check]:
    return [
        volume_anomaly(
            "general__rowcount_anomaly_7d", WARN, "deviation_ratio", "txns", "transaction_ts",
            details="deviation_ratio={metric}, today_cnt={today_cnt}, avg_7d={avg}, threshold={threshold}",
        ),
        volume_anomaly(
            "general__alert_volume_anomaly_7d", WARN, "alert_deviation_ratio", "alerts", "alert_ts",
            details="alert_deviation_ratio={metric}, today_cnt={today_cnt}, avg_7d={avg}, threshold={threshold}",
        ),
        missing_rate(
            "aml__kyc_missing_rate", WARN, "kyc_missing_rate", "customers", ("kyc_status",), 0.05,
            details="kyc_missing_rate={metric}, bad_cnt={bad_cnt}, total_cnt={total_cnt}, threshold={threshold}",
        ),
        missing_rate(
            "aml__sanctions_fields_coverage", WARN, "sanctions_bad_rate", "sanctions_list",
            ("entity_name", "country"), 0.01,
            details="sanctions_bad_rate={metric}, bad_cnt={bad_cnt}, total_cnt={total_cnt}, threshold={threshold}",
        ),
        transaction_p99(exact=exact_quantile),
    ]


def transaction_p99(exact: bool = True, name: str = "aml__transaction_p99_sanity") -> Check:
    """99th-percentile day amount at most 10000; ``exact=False`` for the approximate form."""
    return quantile_bound(
        name, WARN, "p99_amt", "txns", "amount", 0.99, 10000.0, exact=exact,
        day_col="transaction_ts", details="p99_amt={metric}, threshold={threshold}",
    )


def aml_suite(exact_quantile: bool = True) -> list[Check]:
    """The sixteen checks, blocking ones first."""
    return blocking_checks() + advisory_checks(exact_quantile)


def check_named(name: str) -> Check:
    """One check of the suite by name (the approximate p99 included)."""
    if name == "aml__transaction_p99_sanity_approx":
        return transaction_p99(exact=False, name=name)
    for check in aml_suite():
        if check.name == name:
            return check
    raise KeyError(name)
