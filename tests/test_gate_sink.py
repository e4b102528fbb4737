"""The gate's fail-closed rules and the results table's write modes."""

import datetime as dt

import pytest

from helpers import RUN, tables
from sparkdq.operators.base import FAIL, WARN, RESULTS_SCHEMA
from sparkdq.operators.checks import row_count
from sparkdq.plans.aml import aml_suite
from sparkdq.plans.engine import evaluate
from sparkdq.plans.gate import GateFailed, enforce, gate
from sparkdq.plans.sink import read_results, write_results

D = dt.date(2025, 1, 2)


def checks():
    return [
        row_count("a", FAIL, "m", "txns"),
        row_count("b", FAIL, "m", "txns"),
        row_count("c", FAIL, "m", "txns"),
        row_count("w", WARN, "m", "txns"),
    ]


def rows(spark, items):
    return spark.createDataFrame(
        [(D, n, sev, "m", p, 1.0, "") for n, sev, p in items], RESULTS_SCHEMA
    )


def test_gate_counts_failed_unknown_missing(spark):
    results = rows(spark, [("a", FAIL, False), ("b", FAIL, None), ("w", WARN, None)])
    v = gate(results, checks(), D).first()
    assert (v["gate_pass"], v["failed_cnt"], v["unknown_cnt"], v["missing_cnt"], v["warn_cnt"]) == (
        False, 1, 1, 1, 1,
    )
    assert v["blocking_checks"] == "a,b,c"


def test_gate_worst_row_wins_and_warnings_pass(spark):
    results = rows(
        spark,
        [("a", FAIL, True), ("a", FAIL, True), ("b", FAIL, True), ("c", FAIL, True), ("w", WARN, False)],
    )
    v = gate(results, checks(), D).first()
    assert v["gate_pass"] is True and v["warn_cnt"] == 1 and v["blocking_checks"] == ""
    again = results.unionByName(rows(spark, [("c", FAIL, False)]))
    assert gate(again, checks(), D).first()["gate_pass"] is False


def test_enforce_raises(spark):
    verdicts = gate(rows(spark, []), checks(), D)
    with pytest.raises(GateFailed):
        enforce(verdicts)


def test_replace_day_is_idempotent_and_append_keeps(spark, tmp_path):
    t = tables(spark)
    d1, d2 = RUN, RUN - dt.timedelta(days=1)
    replaced, appended = str(tmp_path / "replace"), str(tmp_path / "append")
    for d in (d1, d2, d1):
        part = evaluate(spark, t, aml_suite(), d)
        write_results(part, replaced, mode="replace_day")
        write_results(part, appended, mode="append")
    r = read_results(spark, replaced)
    a = read_results(spark, appended)
    assert r.where(f"run_date = '{d1}'").count() == 16
    assert r.where(f"run_date = '{d2}'").count() == evaluate(spark, t, aml_suite(), d2).count()
    assert a.where(f"run_date = '{d1}'").count() == 32
    assert gate(r, aml_suite(), d1).first()["missing_cnt"] == 0


def test_check_failing_at_run_time_is_recorded_not_fatal(spark, tmp_path):
    from sparkdq.plans.custom import sql_check
    from sparkdq.plans.runs import record_range

    # analyses fine, fails only when it runs
    boom = sql_check(
        "custom__fails_when_run",
        FAIL,
        "m",
        "SELECT true AS check_pass, 1 / (COUNT(*) - COUNT(*)) AS metric_value, 'x' AS details FROM txns",
    )
    suite = aml_suite() + [boom]
    target = str(tmp_path / "results")
    verdict = record_range(spark, tables(spark), RUN, RUN, target, suite, on_block="return").first()
    recorded = {r["check_name"]: r for r in read_results(spark, target).collect()}
    assert len(recorded) == 17
    assert recorded["custom__fails_when_run"]["check_pass"] is None
    assert recorded["custom__fails_when_run"]["details"].startswith("error: ")
    assert recorded["general__rowcount_today_transactions"]["check_pass"] is True
    assert verdict["gate_pass"] is False and "custom__fails_when_run" in verdict["blocking_checks"]


def test_a_built_in_check_failing_at_run_time_is_recorded(spark, tmp_path):
    """A text that is no number fails only while the amounts are read."""
    from pyspark.sql import functions as F

    from sparkdq.plans.engine import isolated
    from sparkdq.sources import load_all

    t = dict(tables(spark))
    t["txns"] = t["txns"].withColumn("amount", F.lit("much"))
    target = str(tmp_path / "results")
    isolated(lambda evaluate: write_results(evaluate(spark, load_all(spark, t), aml_suite(), RUN), target))
    recorded = {r["check_name"]: r for r in read_results(spark, target).collect()}
    assert recorded["aml__transaction_amount_currency_hard_rules"]["check_pass"] is None
    assert recorded["general__rowcount_today_transactions"]["check_pass"] is True


def test_daily_run_with_stored_names_own_check_and_named_table(spark, tmp_path):
    from sparkdq import jobs
    from sparkdq.plans.custom import sql_check

    t = dict(tables(spark))
    t.pop("txns").createOrReplaceTempView("transactions")
    t["txns"] = "catalog:transactions"
    own = sql_check(
        "own__accounts", FAIL, "m",
        "SELECT COUNT(*) > 99 AS check_pass, COUNT(*) AS metric_value, 'few' AS details FROM accounts;",
    )
    spark.sql(
        f"CREATE TABLE dq_results ({RESULTS_SCHEMA}) USING parquet PARTITIONED BY (run_date) "
        f"LOCATION '{tmp_path}/named'"
    )
    try:
        for d in (RUN, RUN - dt.timedelta(days=1), RUN):
            got = jobs.recorded_daily_run(spark, t, "catalog:dq_results", d, [own], on_block="return").collect()
        assert len(got) == 17 and {r["run_date"] for r in got} == {RUN}
        assert {r["check_name"]: r["metric_value"] for r in got}["own__accounts"] == 5
        assert spark.table("dq_results").select("run_date").distinct().count() == 2
        with pytest.raises(GateFailed, match="own__accounts"):
            jobs.recorded_daily_run(spark, t, "catalog:dq_results", RUN, [own])
    finally:
        spark.sql("DROP TABLE dq_results")
        spark.catalog.dropTempView("transactions")
