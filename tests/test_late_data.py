"""Results as a run saw them, against running the suite on what had landed by then."""

import datetime as dt

import pytest
from helpers import RUN, tables, ts
from pyspark.sql import functions as F

from sparkdq import jobs
from sparkdq.plans.aml import check_named
from sparkdq.plans.engine import evaluate
from sparkdq.plans.late_data import CHECKS
from sparkdq.sources import load_all

START, DAY, END = dt.date(2025, 3, 8), dt.date(2025, 3, 11), dt.date(2025, 3, 12)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_the_suite_on_truncated_tables(spark, data_dir, folder):
    folder = str(data_dir / folder)
    rows = jobs.results_changed_by_late_data(spark, folder, start=START, end=END).collect()
    found = {(r["run_date"], r["check_name"]): r for r in rows}
    assert len(rows) == len(found) == 5 * len(CHECKS)
    whole = load_all(spark, folder, columns="full")
    checks = [check_named(name) for name in CHECKS]
    landed = whole["txns"].where(F.col("ingest_ts") < F.lit(DAY + dt.timedelta(days=1)).cast("timestamp"))
    for txns, label in ((landed, "then"), (whole["txns"], "now")):
        given = {"txns": txns, "accounts": whole["accounts"], "alerts": whole["alerts"]}
        want = {r["check_name"]: r for r in evaluate(spark, given, checks, DAY).collect()}
        for name in CHECKS:
            row, wanted = found[DAY, name], want.get(name, {"check_pass": None, "metric_value": None})
            assert row[f"pass_{label}"] == wanted["check_pass"], (name, label)
            assert row[f"value_{label}"] == pytest.approx(wanted["metric_value"]), (name, label)
    for row in rows:
        assert row["verdict_changed"] == (row["pass_then"] is not row["pass_now"])


def test_one_unreadable_amount_fails_only_the_checks_that_read_amounts(spark):
    """Amounts stored as text, one of them made up to be no number."""
    given = dict(tables(spark))
    text = given["txns"].withColumn("amount", F.col("amount").cast("string"))
    broken = spark.createDataFrame([(7777, 100, 1, "12,5O", "USD", ts(RUN))], text.schema)
    given["txns"] = text.unionByName(broken)
    day = dt.timedelta(days=1)
    history = jobs.suite_history(spark, given, start=RUN - day, end=RUN + day)
    rows = history.collect()
    errors = {(r["run_date"], r["check_name"]) for r in rows if (r["details"] or "").startswith("error:")}
    reads_amounts = {
        "general__not_null_transactions_keys",
        "aml__transaction_amount_currency_hard_rules",
        "aml__transaction_p99_sanity",
    }
    assert errors == {(RUN, name) for name in reads_amounts}
    assert sum(r["run_date"] == RUN for r in rows) == 16
    verdict = jobs.gatekeeper(spark, given, run_date=RUN, results=history, on_block="return").first()
    assert verdict["unknown_cnt"] == 2 and not verdict["gate_pass"]
