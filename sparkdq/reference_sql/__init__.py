"""Reference SQL: an independent statement of what each job returns.

The ``.sql`` files beside this module are written for DuckDB over the same
Parquet tables registered as views under their logical names. They express
each job in plain SQL (``NOT EXISTS`` rather than anti joins, ``FILTER``
clauses, windows over daily counts) and serve as the tests' oracle.
Templates take ``{run_date}``, ``{start}`` and ``{end}`` as ISO dates.
"""

from __future__ import annotations

import datetime as _dt
from pathlib import Path

from sparkdq.operators.base import FAIL

_HERE = Path(__file__).parent

# Suite order: blocking checks, then advisory ones.
SUITE = (
    ("general__freshness_transactions", "FAIL", "freshness_ok", "freshness_transactions", {}),
    ("general__rowcount_today_transactions", "FAIL", "today_rowcount", "rowcount_today_transactions", {}),
    ("general__not_null_transactions_keys", "FAIL", "null_key_fields_cnt", "not_null_transactions_keys", {}),
    ("general__unique_transaction_id", "FAIL", "dup_transaction_id_cnt", "unique_transaction_id", {}),
    ("general__fk_transactions_to_accounts", "FAIL", "orphan_txn_account_cnt", "fk_transactions_to_accounts", {}),
    ("general__not_null_accounts_customer_id", "FAIL", "null_account_customer_cnt", "not_null_accounts_customer_id", {}),
    ("general__fk_accounts_to_customers", "FAIL", "orphan_account_customer_cnt", "fk_accounts_to_customers", {}),
    ("aml__sanctions_freshness", "FAIL", "sanctions_fresh_ok", "sanctions_freshness", {}),
    ("aml__transaction_amount_currency_hard_rules", "FAIL", "hard_rule_bad_cnt", "transaction_amount_currency_hard_rules", {}),
    ("aml__alert_must_link_transaction", "FAIL", "orphan_alert_txn_cnt", "alert_must_link_transaction", {}),
    ("aml__case_closed_must_have_reason", "FAIL", "closed_missing_reason_cnt", "case_closed_must_have_reason", {}),
    ("general__rowcount_anomaly_7d", "WARN", "deviation_ratio", "volume_anomaly_series", {}),
    ("general__alert_volume_anomaly_7d", "WARN", "alert_deviation_ratio", "volume_anomaly_series", {}),
    ("aml__kyc_missing_rate", "WARN", "kyc_missing_rate", "kyc_missing_rate", {}),
    ("aml__sanctions_fields_coverage", "WARN", "sanctions_bad_rate", "sanctions_fields_coverage", {}),
    ("aml__transaction_p99_sanity", "WARN", "p99_amt", "transaction_p99_sanity", {}),
)


def template(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _fill(text: str, **params) -> str:
    for k, v in params.items():
        text = text.replace("{" + k + "}", str(v))
    return text


def check_sql(check_name: str, run_date: _dt.date | str) -> str:
    for name, _sev, metric, file, params in SUITE:
        if name == check_name and file == "volume_anomaly_series":
            return _one_volume_check(name, metric, run_date)
        if name == check_name:
            return _fill(template(file), run_date=run_date, **params)
    raise KeyError(check_name)


def _one_volume_check(name: str, metric: str, run_date: _dt.date | str) -> str:
    """One date and check of the series, worded as the check words it."""
    series = _fill(template("volume_anomaly_series"), start=run_date, end=run_date)
    return f"""
SELECT check_pass, metric_value,
       '{metric}=' || metric_value::DECIMAL(24,6)::VARCHAR || ', today_cnt=' || today_cnt::VARCHAR
         || ', avg_7d=' || avg_7d::DECIMAL(24,6)::VARCHAR || ', threshold=0.30' AS details
FROM ({series}) WHERE check_name = '{name}'
"""


def suite_sql(run_date: _dt.date | str) -> str:
    parts = [
        f"SELECT DATE '{run_date}' AS run_date, '{name}' AS check_name, '{sev}' AS severity, "
        f"'{metric}' AS metric_name, check_pass, metric_value, details FROM ({check_sql(name, run_date)})"
        for name, sev, metric, _f, _p in SUITE
    ]
    return "\nUNION ALL\n".join(parts)


def _dates(start: _dt.date, end: _dt.date) -> list[_dt.date]:
    return [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]


def history_sql(start, end) -> str:
    from sparkdq.functions import as_date

    return "\nUNION ALL\n".join(suite_sql(d) for d in _dates(as_date(start), as_date(end)))


def gate_sql(results_sql: str, start, end) -> str:
    expected = ", ".join(f"('{n}', '{s}')" for n, s, *_ in SUITE)
    return f"""
WITH results AS ({results_sql}),
expected AS (SELECT * FROM (VALUES {expected}) e(check_name, severity)),
dates AS (SELECT CAST(d AS DATE) AS run_date FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) g(d)),
w AS (SELECT run_date, check_name,
             MIN(CASE WHEN check_pass = FALSE THEN 0 WHEN check_pass IS NULL THEN 1 ELSE 2 END) AS worst
      FROM results GROUP BY 1, 2),
j AS (SELECT d.run_date, e.check_name, e.severity, w.worst
      FROM dates d CROSS JOIN expected e
      LEFT JOIN w ON w.run_date = d.run_date AND w.check_name = e.check_name),
g AS (SELECT run_date,
             COUNT(*) FILTER (WHERE severity = '{FAIL}' AND worst = 0) AS failed_cnt,
             COUNT(*) FILTER (WHERE severity = '{FAIL}' AND worst = 1) AS unknown_cnt,
             COUNT(*) FILTER (WHERE severity = '{FAIL}' AND worst IS NULL) AS missing_cnt,
             COUNT(*) FILTER (WHERE severity = 'WARN' AND (worst IS NULL OR worst < 2)) AS warn_cnt,
             COALESCE(STRING_AGG(check_name, ',' ORDER BY check_name)
                      FILTER (WHERE severity = '{FAIL}' AND (worst IS NULL OR worst < 2)), '') AS blocking_checks
      FROM j GROUP BY run_date)
SELECT run_date, failed_cnt + unknown_cnt + missing_cnt = 0 AS gate_pass, failed_cnt, unknown_cnt,
       missing_cnt, warn_cnt, blocking_checks
FROM g
"""


def incidents_sql(start, end) -> str:
    """Bad dates, each joined to the last good date before it, which names its incident."""
    expected = ", ".join(f"('{n}', '{s}')" for n, s, *_ in SUITE)
    return f"""
WITH results AS MATERIALIZED ({history_sql(start, end)}),
days AS (
  SELECT CAST(d AS DATE) AS run_date, e.check_name, e.severity, r.check_pass, r.metric_value
  FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) g(d)
  CROSS JOIN (VALUES {expected}) e(check_name, severity)
  LEFT JOIN results r ON r.run_date = CAST(d AS DATE) AND r.check_name = e.check_name
),
marked AS (
  SELECT *, MAX(CASE WHEN check_pass THEN run_date END) OVER (PARTITION BY check_name ORDER BY run_date) AS last_good
  FROM days
)
SELECT check_name, severity, MIN(run_date) AS first_date, MAX(run_date) AS last_date, COUNT(*) AS day_cnt,
       COUNT(*) FILTER (WHERE NOT check_pass) AS failed_cnt, MAX(metric_value) AS peak_value,
       MAX(run_date) = DATE '{end}' AS ongoing
FROM marked WHERE check_pass IS NOT TRUE GROUP BY check_name, severity, last_good
"""


def links_sql() -> str:
    from sparkdq.operators.profiles import LINKS

    parts = []
    for child, key, parent, pkey in LINKS:
        parts.append(
            f"SELECT '{child}' AS child_table, '{key}' AS child_column, '{parent}' AS parent_table, "
            f"'{pkey}' AS parent_column, COUNT(*) AS child_cnt, "
            f"COUNT(*) FILTER (WHERE c.{key} IS NULL) AS null_cnt, "
            f"COUNT(*) FILTER (WHERE c.{key} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{pkey} = c.{key})) AS orphan_cnt FROM {child} c"
        )
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT *, null_cnt + orphan_cnt = 0 AS check_pass FROM ({body})"


def column_missing_rates_sql() -> str:
    from pyspark.sql.types import StringType

    from sparkdq.sources import FULL

    parts = []
    for table, cols in FULL.items():
        for c in cols:
            blank = f"{c.name} IS NULL" + (f" OR {c.name} = ''" if isinstance(c.dtype, StringType) else "")
            parts.append(
                f"SELECT '{table}' AS table_name, '{c.name}' AS column_name, COUNT(*) AS row_cnt, "
                f"COUNT(*) FILTER (WHERE {blank}) AS blank_cnt FROM {table}"
            )
    body = "\nUNION ALL\n".join(parts)
    return (
        "SELECT table_name, column_name, row_cnt, blank_cnt, "
        "CASE WHEN row_cnt = 0 THEN 0.0 ELSE blank_cnt / row_cnt END AS blank_rate FROM (" + body + ")"
    )


def query_sql(name: str, run_date, start=None, end=None, second=None) -> str:
    """SQL of a job by its query name, filled with the given parameters."""
    check_names = {n for n, *_ in SUITE}
    if name in check_names:
        return check_sql(name, run_date)
    if name == "suite_results":
        return suite_sql(run_date)
    if name in ("gatekeeper", "daily_dq_run"):
        return gate_sql(suite_sql(run_date), run_date, run_date)
    if name == "check_incidents":
        return incidents_sql(start, end)
    if name == "suite_history":
        return history_sql(start, end)
    if name == "dq_backfill_range":
        return gate_sql(history_sql(start, end), start, end)
    if name == "results_sink":
        return suite_sql(run_date) + "\nUNION ALL\n" + suite_sql(second)
    if name == "results_sink_append":
        return "\nUNION ALL\n".join([suite_sql(run_date), suite_sql(second), suite_sql(run_date)])
    if name == "referential_integrity_matrix":
        return links_sql()
    if name == "column_missing_rates":
        return column_missing_rates_sql()
    return _fill(template(name), run_date=run_date, start=start, end=end)
