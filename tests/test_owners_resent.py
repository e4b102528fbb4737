"""Owners at the time of a transaction and movements sent twice, on small tables made up for the tests."""

import datetime as dt

from sparkdq.operators.owners import owners_at_the_time
from sparkdq.operators.resent import resent_transactions


def at(minute: float) -> dt.datetime:
    return dt.datetime(2025, 3, 1) + dt.timedelta(minutes=minute)


def test_owner_follows_the_versions_of_the_account(spark):
    versions = [
        (1, 10, at(0)), (1, 10, at(0)), (1, 10, at(5)), (1, 20, at(10)), (1, None, at(30)),
        (2, 10, at(0)), (2, 20, at(0)), (2, 30, at(9)), (3, 10, at(0)), (3, None, at(0)), (4, None, at(0)),
        (None, 10, at(0)),
    ]
    accounts = spark.createDataFrame(versions, "account_id long, customer_id long, updated_ts timestamp")
    customers = spark.createDataFrame([(10,), (10,), (30,)], "customer_id long")
    asked = {
        (1, at(-1)): (10, "first_version", True),
        (1, at(0)): (10, "in_force", True),
        (1, at(7)): (10, "in_force", True),
        (1, at(10)): (20, "in_force", False),
        (1, at(99)): (None, "in_force", False),
        (1, None): (None, "no_time", False),
        (2, at(-1)): (None, "ambiguous", False),
        (2, at(5)): (None, "ambiguous", False),
        (2, at(9)): (30, "in_force", True),
        (3, at(1)): (None, "ambiguous", False),
        (4, at(1)): (None, "in_force", False),
        (9, at(1)): (None, "no_account", False),
        (None, at(1)): (None, "no_account", False),
        (None, None): (None, "no_account", False),
    }
    rows = [(k, account, 77, 1, "USD", time) for k, (account, time) in enumerate(asked) for _ in range(2)]
    txns = spark.createDataFrame(
        rows, "transaction_id long, account_id long, customer_id long, amount int, currency string, transaction_ts timestamp"
    )
    found = owners_at_the_time(txns, accounts, customers).collect()
    assert len(found) == len(rows)
    for row in found:
        want = asked[row["account_id"], row["transaction_ts"]]
        assert (row["owner_id"], row["basis"], row["owner_known"]) == want


def test_resent_movements_are_grouped_across_stretches_of_time(spark):
    names = "transaction_id long, account_id long, customer_id long, amount int, currency string, direction string"
    names += ", channel string, counterparty_name string, counterparty_country string, transaction_ts timestamp"

    def row(number, minute, account=1, name=None):
        return (number, account, 1, 5, "USD", "debit", "card", name, "", at(minute))

    rows = [
        # every four minutes for a day, past midnight and all edges of stretches
        *(row(1000 + k, 4 * k) for k in range(400)),
        row(1, 0, 2), row(2, 5, 2), row(2, 5, 2), row(3, 10.01, 2),  # the third comes too late
        row(4, 0, 3), row(4, 1, 3), row(4, 1, 3),  # replays
        row(5, 0, 4), row(6, 0, 4, ""),  # an empty name is no missing name
        row(8, 359, 5), row(7, 361, 5), row(None, 360, 5), row(9, 358, 5),  # around an edge
        row(12, 0, 6), row(11, 0, 6), row(13, 300, 6),
    ]
    found = resent_transactions(spark.createDataFrame(rows, names)).collect()
    groups = {}
    for r in found:
        groups.setdefault((r["account_id"], r["original_id"], r["first_ts"], r["id_cnt"]), []).append(r["transaction_id"])
    assert {k: sorted(v) for k, v in groups.items()} == {
        (1, 1000, at(0), 400): [1000 + k for k in range(400)],
        (2, 1, at(0), 2): [1, 2, 2],
        (5, 9, at(358), 3): [7, 8, 9],
        (6, 11, at(0), 2): [11, 12],
    }
