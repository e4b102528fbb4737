"""The quarantine table and the gate, on transactions made up for the tests."""

import datetime as dt

import pytest

from sparkdq import jobs
from sparkdq.plans.gate import GateFailed
from sparkdq.plans.sink import read_results


def source(spark, amount):
    from pyspark.sql import functions as F

    from sparkdq.sources import FULL

    def table(name, **values):
        columns = [F.lit(values.get(c.name)).cast(c.dtype).alias(c.name) for c in FULL[name]]
        return spark.range(1).select(columns)

    when = dt.datetime(2025, 2, 3, 12)
    txn = {"transaction_id": 1, "account_id": 2, "customer_id": 3, "amount": amount, "currency": "EUR"}
    return {
        "txns": table("txns", transaction_ts=when, ingest_ts=when, **txn),
        "accounts": table("accounts", account_id=2, customer_id=3),
        "customers": table("customers", customer_id=3),
        "alerts": table("alerts"),
        "cases": table("cases"),
        "sanctions_list": table("sanctions_list"),
    }


def test_a_clean_rerun_empties_the_date(spark, tmp_path):
    run = lambda amount: jobs.transaction_violation_rows(
        spark, source(spark, amount), "2025-02-03", target=f"{tmp_path}/quarantine"
    )
    assert run(5).count() == 0
    assert run(-5).count() == 1
    assert run(5).count() == 0


def test_a_blocked_date_is_recorded_and_stops_the_caller(spark, tmp_path):
    with pytest.raises(GateFailed):
        jobs.gatekeeper(spark, source(spark, -5), "2025-02-03")
    target = f"{tmp_path}/results"
    with pytest.raises(GateFailed):
        jobs.daily_dq_run(spark, source(spark, -5), "2025-02-03", target)
    assert read_results(spark, target).count() >= 14


def test_a_run_date_is_required(spark):
    with pytest.raises(ValueError, match="run_date"):
        jobs.gatekeeper(spark, source(spark, 5))
