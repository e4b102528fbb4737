"""Latest account versions, owner mismatches, arrival lags and clock skew on hand-built rows.

All rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from sparkdq.operators import consistency

ACC = "account_id bigint, customer_id bigint, account_type string, status string, opened_date date, updated_ts timestamp"
TXN = (
    "transaction_id bigint, account_id bigint, customer_id bigint, amount decimal(18,2), currency string, "
    "transaction_ts timestamp, ingest_ts timestamp, source_file string"
)
D = dt.date(2025, 3, 18)


def t(day_offset, hour=12):
    base = dt.datetime(2025, 3, 18, hour)
    return base + dt.timedelta(days=day_offset)


def accounts(spark):
    rows = [
        (1, 10, "checking", "active", D, t(-5)),
        (1, 11, "checking", "active", D, t(-1)),  # newer owner wins
        (1, 11, "checking", "active", D, t(-1)),  # exact re-send
        (2, None, "savings", "closed", D, t(-2)),
        (2, 20, "savings", "closed", D, t(-2)),  # same time: non-NULL owner ranks higher
        (3, None, "business", "frozen", D, t(-3)),  # no owner
        (None, 99, "checking", "active", D, t(-3)),  # no id: left out
    ]
    return spark.createDataFrame(rows, ACC)


def test_latest_accounts_picks_newest_and_breaks_ties(spark):
    got = {r["account_id"]: (r["customer_id"], r["row_cnt"]) for r in consistency.latest_accounts(accounts(spark)).collect()}
    assert got == {1: (11, 3), 2: (20, 2), 3: (None, 1)}


def test_customer_mismatch_pairs(spark):
    rows = [
        (1, 1, 11, Decimal("5.00"), "USD", t(0, 9), t(0, 9), "b1"),  # owner: fine
        (2, 1, 10, Decimal("7.00"), "USD", t(0, 10), t(0, 10), "b1"),  # former owner: mismatch
        (3, 1, 10, Decimal("8.00"), "USD", t(0, 11), t(0, 11), "b1"),
        (4, 2, 21, Decimal("1.00"), "USD", t(0, 12), t(0, 12), "b1"),  # mismatch
        (5, 3, 30, Decimal("1.00"), "USD", t(0, 12), t(0, 12), "b1"),  # account without owner
        (6, 9, 30, Decimal("1.00"), "USD", t(0, 12), t(0, 12), "b1"),  # unknown account
        (7, 1, None, Decimal("1.00"), "USD", t(0, 12), t(0, 12), "b1"),  # no stated customer
        (8, 1, 10, Decimal("1.00"), "USD", t(-1, 12), t(-1, 12), "b1"),  # other day
    ]
    txns = spark.createDataFrame(rows, TXN)
    got = sorted(
        (r["account_id"], r["owner_customer_id"], r["customer_id"], r["txn_cnt"], r["total_amount"])
        for r in consistency.customer_mismatch_pairs(txns, accounts(spark), D).collect()
    )
    assert got == [(1, 11, 10, 2, Decimal("15.00")), (2, 20, 21, 1, Decimal("1.00"))]


def test_arrival_profile_clock_skew_and_batches(spark):
    rows = [
        (1, 1, 1, Decimal("1.00"), "USD", t(0), t(0), "b1"),
        (2, 1, 1, Decimal("1.00"), "USD", t(0), t(3), "b2"),  # three days late
        (3, 1, 1, Decimal("-1.00"), "", t(0, 23), t(1, 1), "b2"),  # next day, bad row
        (4, 1, 1, Decimal("1.00"), "USD", t(365), t(0), "b1"),  # clock a year ahead
        (5, 1, 1, Decimal("1.00"), "USD", None, t(0), "b3"),  # no time
    ]
    txns = spark.createDataFrame(rows, TXN)
    prof = {r["dt"]: r for r in consistency.late_arrival_profile(txns).collect()}
    assert set(prof) == {D, D + dt.timedelta(days=365)}
    day = prof[D]
    assert (day["row_cnt"], day["late_cnt"], day["early_cnt"], day["max_lag_days"]) == (3, 2, 0, 3)
    assert abs(day["late_rate"] - 2 / 3) < 1e-12
    assert prof[D + dt.timedelta(days=365)]["early_cnt"] == 1

    skew = consistency.clock_skew_transactions(txns).collect()
    assert [r["transaction_id"] for r in skew] == [4]
    assert skew[0]["skew_hours"] == 365 * 24

    batches = {r["source_file"]: (r["row_cnt"], r["bad_row_cnt"]) for r in consistency.landing_batch_profile(txns).collect()}
    assert batches == {"b1": (2, 0), "b2": (2, 1), "b3": (1, 1)}


def test_large_wire_daily_profile_normalises_currency(spark):
    schema = "amount decimal(18,2), currency string, channel string, transaction_ts timestamp"
    rows = [
        (Decimal("10000.00"), "USD", "wire", t(0)),  # exactly the threshold counts
        (Decimal("25000.00"), " usd", "wire", t(0)),  # same currency once trimmed and upper-cased
        (Decimal("9999.99"), "USD", "wire", t(0)),
        (Decimal("50000.00"), "USD", "card", t(0)),  # not a wire
        (Decimal("70000.00"), "", "wire", t(0)),  # blank code groups as NULL
        (None, "EUR", "wire", t(0)),
        (Decimal("90000.00"), "EUR", "wire", None),  # no time
    ]
    got = {
        r["currency"]: (r["wire_cnt"], r["large_wire_cnt"], r["large_wire_amount"], r["max_wire_amount"])
        for r in consistency.large_wire_daily_profile(spark.createDataFrame(rows, schema)).collect()
    }
    assert got == {
        "USD": (3, 2, Decimal("35000.00"), Decimal("25000.00")),
        None: (1, 1, Decimal("70000.00"), Decimal("70000.00")),
        "EUR": (1, 0, None, None),
    }
