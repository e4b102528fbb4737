"""The suite over hand-built tables, against values counted by hand."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from helpers import RUN, TXN_SCHEMA, day, tables, ts
from sparkdq import jobs
from sparkdq.plans.aml import aml_suite, check_named
from sparkdq.plans.engine import evaluate
from sparkdq.sources import load_all

# check -> (check_pass, metric_value) for RUN over helpers.tables
EXPECTED = {
    "general__freshness_transactions": (True, 0.0),
    "general__rowcount_today_transactions": (True, 19.0),
    # NULL id, NULL account, NULL customer, NULL amount, '' and NULL currency
    "general__not_null_transactions_keys": (False, 6.0),
    # 19 rows, 17 distinct non-NULL ids
    "general__unique_transaction_id": (False, 2.0),
    # account 999 and a NULL account
    "general__fk_transactions_to_accounts": (False, 2.0),
    "general__not_null_accounts_customer_id": (False, 1.0),
    # owner 77 and a NULL owner
    "general__fk_accounts_to_customers": (False, 2.0),
    "aml__sanctions_freshness": (True, 1.0),
    # 0.00 and -5.00; '' and NULL currency (' ' is present)
    "aml__transaction_amount_currency_hard_rules": (False, 4.0),
    # alert on transaction 424242; the NULL link is not counted
    "aml__alert_must_link_transaction": (False, 1.0),
    # only lower-case 'closed' with NULL or '' reason
    "aml__case_closed_must_have_reason": (False, 1.0),
    # 19 today against 10 on each of the seven days before
    "general__rowcount_anomaly_7d": (False, 0.9),
    # 3 today against 1 on the only earlier day with alerts
    "general__alert_volume_anomaly_7d": (False, 2.0),
    "aml__kyc_missing_rate": (False, 2 / 6),
    "aml__sanctions_fields_coverage": (False, 3 / 5),
    # 18 amounts: the nearest-rank 99th percentile is the largest
    "aml__transaction_p99_sanity": (False, 50000.0),
}


@pytest.fixture(scope="module")
def results(spark):
    rows = evaluate(spark, tables(spark), aml_suite(), RUN).collect()
    return {r["check_name"]: r for r in rows}


def test_every_check_has_one_row(results):
    assert set(results) == set(EXPECTED)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_check_values(results, name):
    want_pass, want_metric = EXPECTED[name]
    row = results[name]
    assert row["run_date"] == RUN
    assert row["check_pass"] is want_pass
    assert row["metric_value"] == pytest.approx(want_metric)


def test_details_texts(results):
    assert results["general__freshness_transactions"]["details"] == (
        "max_dt=2025-03-18, run_date=2025-03-18, lag_days=0"
    )
    assert results["general__rowcount_anomaly_7d"]["details"] == (
        "deviation_ratio=0.900000, today_cnt=19, avg_7d=10.000000, threshold=0.30"
    )
    assert results["aml__kyc_missing_rate"]["details"] == (
        "kyc_missing_rate=0.333333, bad_cnt=2, total_cnt=6, threshold=0.05"
    )
    assert results["aml__case_closed_must_have_reason"]["details"] == "closed_missing_reason_cnt=1"


def test_severity_labels(results):
    fails = {n for n, r in results.items() if r["severity"] == "FAIL"}
    assert len(fails) == 11
    assert {r["severity"] for r in results.values()} == {"FAIL", "WARN"}


def test_check_alone_equals_combined(spark, results):
    t = tables(spark)
    for name in ("general__unique_transaction_id", "aml__transaction_amount_currency_hard_rules"):
        alone = evaluate(spark, t, [check_named(name)], RUN).first()
        assert alone["metric_value"] == results[name]["metric_value"]
        assert alone["details"] == results[name]["details"]


def test_range_equals_each_day(spark):
    t = tables(spark)
    start, end = RUN - dt.timedelta(days=3), RUN + dt.timedelta(days=1)
    history = {(r["run_date"], r["check_name"]): r for r in evaluate(spark, t, aml_suite(), start, end).collect()}
    d = start
    while d <= end:
        for r in evaluate(spark, t, aml_suite(), d).collect():
            h = history.pop((d, r["check_name"]))
            assert (h["check_pass"], h["metric_value"], h["details"]) == (
                r["check_pass"],
                r["metric_value"],
                r["details"],
            )
        d += dt.timedelta(days=1)
    assert not history


def test_empty_day(spark):
    """A date with no rows: counts are 0, the quantile passes with NULL, volume check is absent."""
    empty = dt.date(2025, 4, 20)
    rows = {r["check_name"]: r for r in evaluate(spark, tables(spark), aml_suite(), empty).collect()}
    assert rows["general__rowcount_today_transactions"]["metric_value"] == 0
    assert rows["general__rowcount_today_transactions"]["check_pass"] is False
    assert rows["aml__transaction_p99_sanity"]["check_pass"] is True
    assert rows["aml__transaction_p99_sanity"]["metric_value"] is None
    assert "general__rowcount_anomaly_7d" not in rows


def test_broken_check_reports_error_and_others_run(spark):
    from sparkdq.operators.checks import not_null

    broken = not_null("broken", "FAIL", "x", "txns", ("no_such_column",), day_col="transaction_ts")
    rows = {
        r["check_name"]: r
        for r in evaluate(
            spark, tables(spark), [broken, check_named("general__unique_transaction_id")], RUN
        ).collect()
    }
    assert rows["broken"]["check_pass"] is None
    assert rows["broken"]["details"].startswith("error:")
    assert rows["general__unique_transaction_id"]["metric_value"] == 2


def test_checks_of_one_day_share_a_scan(spark):
    """Row count, key fields and hard rules read the day's transactions once between them."""
    names = (
        "general__rowcount_today_transactions",
        "general__not_null_transactions_keys",
        "aml__transaction_amount_currency_hard_rules",
    )
    t = dict(tables(spark))
    plan = evaluate(spark, t, [check_named(n) for n in names], RUN)._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("[transaction_id#") == 1


def volume(spark, counts):
    """The volume check for RUN, with so many transactions on each day given by its offset."""
    t = dict(tables(spark))
    rows = [(1, 1, 1, None, None, ts(day(offset))) for offset, n in counts.items() for _ in range(n)]
    t["txns"] = spark.createDataFrame(rows, TXN_SCHEMA)
    return evaluate(spark, t, [check_named("general__rowcount_anomaly_7d")], RUN).first()


def test_volume_thirty_percent_off_still_passes(spark):
    assert volume(spark, {-2: 10, 0: 13})["check_pass"] is True
    assert volume(spark, {-2: 10, 0: 14})["check_pass"] is False


def test_volume_mean_leaves_out_empty_and_older_days(spark):
    row = volume(spark, {-8: 900, -7: 2, -6: 8, -5: 8, -4: 8, -3: 8, -2: 8, -1: 8, 0: 5})
    assert row["metric_value"] == pytest.approx(abs(5 - 50 / 7) / (50 / 7))
    assert volume(spark, {-8: 900, 0: 5})["metric_value"] == 0
    assert volume(spark, {-1: 5}) is None


def test_a_tiny_amount_is_no_violation(spark):
    """Amounts stored as doubles are judged as stored, not rounded to cents."""
    t = dict(tables(spark))
    t["txns"] = t["txns"].withColumn("amount", F.lit(0.004))
    checks = [check_named("aml__transaction_amount_currency_hard_rules")]
    row = evaluate(spark, load_all(spark, t), checks, RUN).first()
    assert "non_positive_amt_cnt=0" in row["details"]


def test_a_missing_column_or_table_fails_only_its_checks(spark):
    t = dict(tables(spark))
    t["cases"] = t["cases"].drop("closing_reason")
    del t["customers"]
    rows = {r["check_name"]: r for r in jobs.suite_results(spark, t, RUN).collect()}
    broken = {n for n, r in rows.items() if r["check_pass"] is None}
    assert broken == {
        "aml__case_closed_must_have_reason", "general__fk_accounts_to_customers", "aml__kyc_missing_rate",
    }
    assert "closing_reason" in rows["aml__case_closed_must_have_reason"]["details"]
    assert len(rows) == 16
