"""What is published, publishing again, and a publication that fails its verification."""

import pytest

from sparkdq import jobs
from sparkdq.operators import estate
from sparkdq.operators.listings import TXN_COLUMNS, judged_transactions
from sparkdq.plans.publish import publish, published
from sparkdq.session import stored
from sparkdq.sources import FULL


def test_a_failed_verification_leaves_the_published_version(spark, tmp_path):
    target = str(tmp_path / "set")

    def fail(written):
        assert written["numbers"].count() == 3
        raise RuntimeError("not today")

    for size in (1, 2):
        publish(spark, target, {"numbers": spark.range(size)}, lambda written: None)
        assert published(spark, target, "numbers").count() == size
    with pytest.raises(RuntimeError, match="not today"):
        publish(spark, target, {"numbers": spark.range(3)}, fail)
    assert published(spark, target, "numbers").count() == 2


def test_a_published_estate_loses_nothing_when_published_again(spark, data_dir, tmp_path):
    target = str(tmp_path / "estate")
    first = {r["table_name"]: r for r in jobs.trusted_estate(spark, str(data_dir / "odd"), target).collect()}
    tables = {name: published(spark, target, name) for name in first}
    again = {r["table_name"]: r for r in jobs.trusted_estate(spark, tables, target).collect()}
    assert sum(r["error_cnt"] + r["orphaned_cnt"] for r in first.values()) > 0
    for name, row in again.items():
        assert row["input_cnt"] == row["published_cnt"] == first[name]["published_cnt"]


def made_up_transactions(spark):
    """Made up for the test: a copy, a conflict, missing keys, an unknown account, and one row without fault."""
    columns = {name: "'x'" for name in TXN_COLUMNS} | {
        "transaction_id": "element_at(array(1, 1, 2, 2, null, 3, 4, 5), int(id) + 1)",
        "account_id": "element_at(array(10, 10, 10, 10, 10, null, 99, 10), int(id) + 1)",
        "customer_id": "1",
        "amount": "if(id = 3, 8, 7)",
        "transaction_ts": "timestamp '2025-01-01 12:00:00'",
        "ingest_ts": "timestamp '2025-01-02 12:00:00'",
    }
    return spark.range(8).selectExpr(*[f"{value} as {name}" for name, value in columns.items()])


def test_transactions_are_read_once_when_their_faults_are_known(spark):
    accounts = spark.createDataFrame([(10,), (10,), (None,)], "account_id int")
    judged = judged_transactions(made_up_transactions(spark), accounts)
    found = sorted((r["transaction_id"] or 0, r["repeated"], *r["reasons"]) for r in judged.collect())
    assert found == [
        (0, False, "null_transaction_id"),
        (1, True),
        (1, True),
        (2, True, "conflicting_rows"),
        (2, True, "conflicting_rows"),
        (3, False, "null_account_id"),
        (4, False, "orphan_account"),
        (5, False),
    ]
    assert judged._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 8") == 1


def test_an_estate_is_judged_without_judging_transactions_again(spark, monkeypatch):
    """Copies are counted apart from the other transactions, so these are read twice."""
    rows = {"accounts": [(10, 1), (10, 1), (99, 2), (None, 1)], "customers": [(1,)], "alerts": [(1, 1), (2, 4), (3, 7), (4, None)]}
    tables = {"txns": made_up_transactions(spark)}
    for name in FULL.keys() - tables.keys():
        schema = ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in FULL[name])
        filled = [row + (None,) * (len(FULL[name]) - len(row)) for row in rows.get(name, [])]
        tables[name] = spark.createDataFrame(filled, schema)
    plans = {}

    def kept(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(estate, "stored", kept)
    found = {name: tuple(counts) for name, *counts in jobs.trusted_estate(spark, tables).collect()}
    assert found == {
        "txns": (8, 1, 4, 1, 2),
        "accounts": (4, 1, 1, 0, 2),
        "customers": (1, 0, 0, 0, 1),
        "alerts": (4, 0, 1, 1, 2),
        "cases": (0, 0, 0, 0, 0),
        "sanctions_list": (0, 0, 0, 0, 0),
    }
    assert plans["txns"].count("Range (0, 8") == 2
