"""Small hand-built versions of the six tables for unit tests.

All rows are made up for the tests. Each table carries the odd rows the
checks must handle: NULL keys and times, blank and mixed-case texts,
repeated ids, orphans, and rows dated outside the run date.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

RUN = dt.date(2025, 3, 18)


def ts(day: dt.date, hour: int = 12) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour)


def day(offset: int) -> dt.date:
    return RUN + dt.timedelta(days=offset)


TXN_SCHEMA = (
    "transaction_id bigint, account_id bigint, customer_id bigint, amount decimal(18,2), "
    "currency string, transaction_ts timestamp"
)


def txn_rows():
    rows = []
    tid = 1
    # seven quiet days before the run date, 10 rows each
    for off in range(-7, 0):
        for _ in range(10):
            rows.append((tid, 100, 1, Decimal("10.00"), "USD", ts(day(off))))
            tid += 1
    # run date: 20 rows, some odd
    for i in range(14):
        rows.append((tid, 100 + (i % 2), 1, Decimal(f"{i + 1}.00"), "USD", ts(RUN, i)))
        tid += 1
    rows += [
        (tid, 100, 1, Decimal("0.00"), "USD", ts(RUN)),  # zero amount
        (tid + 1, 100, 1, Decimal("-5.00"), " ", ts(RUN)),  # negative and blank currency
        (tid + 1, 100, 1, Decimal("7.00"), "usd", ts(RUN)),  # repeated id
        (None, 999, 1, Decimal("50000.00"), "", ts(RUN)),  # NULL id, unknown account, empty ccy
        (tid + 2, None, None, None, None, ts(RUN, 23)),  # NULL account, customer, amount, ccy
        (tid + 3, 100, 1, Decimal("1.00"), "EUR", None),  # no time: on no date
    ]
    return rows


def tables(spark: SparkSession) -> dict:
    txns = spark.createDataFrame(txn_rows(), TXN_SCHEMA)
    accounts = spark.createDataFrame(
        [(100, 1), (101, 2), (101, 2), (102, None), (103, 77)],
        "account_id bigint, customer_id bigint",
    )
    customers = spark.createDataFrame(
        [(1, "verified"), (2, None), (3, " "), (4, ""), (5, "VERIFIED"), (6, "pending")],
        "customer_id bigint, kyc_status string",
    )
    alert_rows = [(1, ts(day(-1))), (2, ts(RUN)), (None, ts(RUN)), (424242, ts(RUN)), (3, None)]
    alerts = spark.createDataFrame(alert_rows, "transaction_id bigint, alert_ts timestamp")
    cases = spark.createDataFrame(
        [("closed", "resolved"), ("closed", None), ("closed", " "), ("Closed", None), ("open", None), (None, None)],
        "status string, closing_reason string",
    )
    sanctions = spark.createDataFrame(
        [("A", "US", day(-3)), (None, "US", day(-3)), (" ", "GB", day(-1)), ("B", "", day(-1)), ("C", None, None)],
        "entity_name string, country string, load_date date",
    )
    return {
        "txns": txns,
        "accounts": accounts,
        "customers": customers,
        "alerts": alerts,
        "cases": cases,
        "sanctions_list": sanctions,
    }
