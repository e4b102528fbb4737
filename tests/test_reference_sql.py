"""Every job with a reference SQL statement, on Spark and on DuckDB, compared as multisets."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from sparkdq import jobs
from sparkdq.reference_sql import query_sql

TABLES = ("txns", "accounts", "customers", "alerts", "cases", "sanctions_list")
RUN, SECOND = dt.date(2025, 3, 18), dt.date(2025, 3, 5)
START, END = dt.date(2025, 3, 8), dt.date(2025, 3, 20)

SINGLE = [
    "general__freshness_transactions",
    "general__rowcount_today_transactions",
    "general__not_null_transactions_keys",
    "general__unique_transaction_id",
    "general__fk_transactions_to_accounts",
    "general__not_null_accounts_customer_id",
    "general__fk_accounts_to_customers",
    "aml__sanctions_freshness",
    "aml__transaction_amount_currency_hard_rules",
    "aml__alert_must_link_transaction",
    "aml__case_closed_must_have_reason",
    "general__rowcount_anomaly_7d",
    "general__alert_volume_anomaly_7d",
    "aml__kyc_missing_rate",
    "aml__sanctions_fields_coverage",
    "aml__transaction_p99_sanity",
]
BY_DATE = [
    "transaction_violation_rows",
    "duplicate_transaction_ids",
    "orphan_transactions",
    "orphan_alerts",
    "suite_results",
    "gatekeeper",
    "daily_dq_run",
    "custom_sql_check",
    "freshness_by_table",
    "source_day_slice",
    "customer_mismatch_pairs",
]
WHOLE = [
    "orphan_accounts",
    "closed_cases_missing_reason",
    "kyc_missing_customers",
    "sanctions_incomplete_entries",
    "daily_volume_series",
    "column_missing_rates",
    "key_uniqueness_by_table",
    "referential_integrity_matrix",
    "account_snapshot_latest",
    "late_arrival_profile",
    "clock_skew_transactions",
    "landing_batch_profile",
    "large_wire_daily_profile",
    "alert_subject_trace",
    "sanctions_load_changes",
    "trusted_transactions",
    "transaction_owner_asof",
    "resent_transactions",
    "failure_hotspots",
    "overdue_alerts",
    "trusted_estate",
]
RANGED = ["suite_history", "dq_backfill_range", "volume_anomaly_series", "check_incidents"]


def norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def run_spark(spark, name, folder):
    fn = getattr(jobs, name.split("__", 1)[1] if "__" in name else name)
    gated = {"on_block": "return"} if name in ("gatekeeper", "daily_dq_run", "dq_backfill_range") else {}
    if name in BY_DATE or name in SINGLE:
        return fn(spark, folder, run_date=RUN, **gated)
    if name in RANGED:
        return fn(spark, folder, start=START, end=END, **gated)
    if name.startswith("results_sink"):
        return fn(spark, folder, dates=(RUN, SECOND, RUN))
    return fn(spark, folder)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize(
    "name", SINGLE + BY_DATE + WHOLE + RANGED + ["results_sink", "results_sink_append"]
)
def test_job_matches_sql(spark, folder, duck, name):
    df = run_spark(spark, name, folder)
    cols = df.columns
    got = sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=sort_key)
    rel = duck.execute(query_sql(name, RUN, START, END, SECOND))
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols] if set(cols) <= set(names) else list(range(len(names)))
    want = sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=sort_key)
    assert got == want
