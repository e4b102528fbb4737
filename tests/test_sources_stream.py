"""Loading and validating inputs, user SQL checks, the approximate p99, and the stream."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from helpers import RUN, TXN_SCHEMA, tables, ts
from sparkdq import jobs
from sparkdq.plans.aml import aml_suite
from sparkdq.plans.custom import sql_check
from sparkdq.plans.engine import evaluate
from sparkdq.plans.runs import daily_run
from sparkdq.sources import SchemaError, load, validate
from sparkdq.streaming.incremental import affected_dates, run_incremental
from sparkdq.plans.sink import read_results


def test_load_keeps_declared_columns_and_casts(spark):
    raw = spark.createDataFrame(
        [(1, 2, 3, "4.50", "USD", dt.datetime(2025, 3, 18, 1), "extra")],
        "TRANSACTION_ID int, account_id int, customer_id int, amount string, currency string, "
        "transaction_ts timestamp, other string",
    )
    df = load(spark, {"txns": raw}, "txns", day_col="transaction_ts", run_date=RUN)
    assert df.columns == ["transaction_id", "account_id", "customer_id", "amount", "currency", "transaction_ts"]
    assert dict(df.dtypes)["amount"] == "decimal(18,2)"
    assert df.count() == 1


def test_missing_column_is_reported(spark):
    t = dict(tables(spark))
    t["cases"] = t["cases"].drop("closing_reason")
    report = {(r["table_name"], r["column_name"]): r for r in validate(spark, t).collect()}
    assert report[("cases", "closing_reason")]["ok"] is False
    assert report[("cases", "closing_reason")]["found_type"] is None
    assert report[("txns", "amount")]["ok"] is True
    with pytest.raises(SchemaError):
        daily_run(spark, t, RUN, "unused-target")


def test_user_sql_check(spark):
    check = sql_check(
        "user__big_amounts", "WARN", "big_cnt",
        "SELECT COUNT(*) = 0 AS check_pass, COUNT(*) AS metric_value, 'big=' || COUNT(*) AS details "
        "FROM {txns} WHERE amount > 1000 AND to_date(transaction_ts) = :run_date",
    )
    bad = sql_check("user__bad", "WARN", "x", "SELECT 1 AS metric_value FROM {txns}")
    rows = {r["check_name"]: r for r in evaluate(spark, tables(spark), [check, bad], RUN).collect()}
    assert (rows["user__big_amounts"]["check_pass"], rows["user__big_amounts"]["metric_value"]) == (False, 1.0)
    assert rows["user__big_amounts"]["details"] == "big=1"
    assert rows["user__bad"]["check_pass"] is None and "check_pass" in rows["user__bad"]["details"]


def test_approx_p99_within_rank_error(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    got = jobs.transaction_p99_sanity_approx(spark, folder, run_date=RUN).first()["metric_value"]
    amounts = sorted(
        float(r["amount"])
        for r in jobs.source_day_slice(spark, folder, run_date=RUN).where(F.col("amount").isNotNull()).collect()
    )
    n = len(amounts)
    k = math.ceil(0.99 * n)
    err = math.ceil(n / 10_000) + 1
    window = amounts[max(0, k - 1 - err): min(n, k + err)]
    assert window[0] <= got <= window[-1]


def test_stream_equals_the_daily_suite_on_every_affected_date(spark, tmp_path):
    """Rows land in three runs of the stream; the last brings a late row and one with a broken clock.

    Before the last run an account arrives that transactions of earlier dates book to, and the old
    transaction files become unreadable, since no batch needs them again.
    """
    static = tables(spark)
    folder = tmp_path / "tables"
    late_account = F.col("account_id") == 100
    for name in ("accounts", "customers", "cases", "sanctions_list"):
        rows = static[name].where(~late_account) if name == "accounts" else static[name]
        rows.write.parquet(f"{folder}/{name}.parquet")
    txns, alerts, target = (str(tmp_path / n) for n in ("txns", "alerts", "results"))
    late, broken = dt.date(2025, 2, 1), dt.date(9999, 12, 31)

    def land(transactions, fired) -> None:
        transactions.write.mode("append").parquet(txns)
        fired.write.mode("append").parquet(alerts)
        run_incremental(spark, txns, alerts, str(folder), target, str(tmp_path / "state")).awaitTermination()

    before = F.to_date("transaction_ts") < RUN
    no_alerts = static["alerts"].limit(0)
    land(static["txns"].where(before), static["alerts"])
    land(static["txns"].where(~before | F.col("transaction_ts").isNull()), no_alerts)
    static["accounts"].where(late_account).write.mode("append").parquet(f"{folder}/accounts.parquet")
    for file in (tmp_path / "txns").glob("*.parquet"):
        file.write_bytes(b"unreadable")
    # made up for the test: it also gives the alert on 424242 its transaction
    odd = [(424242, 100, 1, None, "USD", ts(late)), (5, 100, 1, None, "USD", ts(broken))]
    odd = spark.createDataFrame(odd, TXN_SCHEMA)
    land(odd, no_alerts)

    whole = {**static, "txns": static["txns"].unionByName(odd)}
    seen = [late, broken, *(RUN - dt.timedelta(days=i) for i in range(8))]
    due = affected_dates(seen, broken)
    assert len(due) == 8 + 1 + 8 + 7
    want = evaluate(spark, whole, aml_suite(), late, only=due).collect()
    got = read_results(spark, target).collect()
    order = lambda rows: sorted((tuple(r) for r in rows), key=lambda r: r[:2])
    assert order(got) == order(want)
