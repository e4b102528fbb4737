"""Percentiles from stored summaries and lasting levels of volume, on small tables made up for the tests."""

import datetime as dt
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from sparkdq import jobs
from sparkdq.operators.levels import cut_into_levels, volume_levels

DAY = dt.date(2025, 3, 1)
TXNS = "transaction_id long, account_id long, customer_id long, amount decimal(18,2), currency string, transaction_ts timestamp"


def at(day: int, hour: int = 5) -> dt.datetime:
    return dt.datetime(2025, 3, 1, hour) + dt.timedelta(days=day)


def date(day: int) -> dt.date:
    return DAY + dt.timedelta(days=day)


def test_percentiles_of_ranges_keep_their_rank(spark, tmp_path):
    draw = random.Random(7)
    amounts = {day: [Decimal(round(100 * draw.lognormvariate(4, 3) - 500)) / 100 for _ in range(3000)] for day in (0, 1, 3)}
    amounts[3] += [Decimal("-1.00")] * 5000
    amounts[9] = [Decimal("9999999999999999.99")]
    rows = [(1, 1, 1, a, "USD", at(day)) for day, found in amounts.items() for a in found]
    rows += [(1, 1, 1, None, "USD", at(0)), (1, 1, 1, Decimal(1), "USD", None), (1, 1, 1, None, "USD", at(6))]
    source = {"txns": spark.createDataFrame(rows, TXNS)}
    target = str(tmp_path / "summaries")
    jobs.record_amounts(spark, source, target, date(-9), date(2))
    jobs.record_amounts(spark, source, target, date(2), date(9))
    jobs.record_amounts(spark, source, target, date(1), date(1))  # a date again
    # The transactions themselves are not read again.
    found = jobs.amount_percentile_history(spark, {}, date(0), date(9), days=3, percentiles=(0, 50, 99, 100), summaries=target)
    assert found.columns == ["end_date", "percentile", "amount_cnt", "amount"]
    rows = sorted(tuple(row) for row in found.collect())
    assert [row[:2] for row in rows] == [(date(d), p) for d in range(10) for p in (0, 50, 99, 100)]
    for end, percentile, count, amount in rows:
        held = [a for day, some in amounts.items() if 0 <= (end - date(day)).days < 3 for a in some]
        assert count == len(held)
        if not held:
            assert amount is None
            continue
        assert sum(a <= amount for a in held) / count >= percentile / 100 - 0.005
        assert sum(a < amount for a in held) / count <= percentile / 100 + 0.005


def best_cuts(counts, shortest):
    """All ways to cut a series, compared one by one."""
    n = len(counts)
    mean = Fraction(sum(counts), n)
    variance = sum((c - mean) ** 2 for c in counts) / n

    def ways(begin):
        if begin == n:
            yield []
        for end in range(begin + shortest, n + 1):
            for rest in ways(end):
                yield [end, *rest]

    def cost(ends):
        parts = [counts[a:b] for a, b in zip([0, *ends], ends)]
        off = sum(sum((c - Fraction(sum(part), len(part))) ** 2 for c in part) for part in parts)
        return off + (len(ends) - 1) * Fraction(2 * math.log(n)) * variance, len(ends), ends

    return min(map(cost, ways(0)))[2]


@pytest.mark.parametrize("seed", range(60))
def test_cuts_are_the_best_of_all(seed):
    draw = random.Random(seed)
    counts = [draw.choice((0, 1, 1, 9)) + 20 * (day > seed % 14) for day in range(draw.randint(3, 15))]
    assert cut_into_levels(counts, 3) == best_cuts(counts, 3)


def test_equal_costs_take_fewer_and_earlier_cuts():
    assert cut_into_levels([4] * 30) == [30]
    assert cut_into_levels([5, 6]) == [2]
    # The middle value is as far from the one level as from the other.
    assert cut_into_levels([0] * 20 + [5] + [10] * 20) == [20, 41]


def test_levels_per_channel_and_landing_source(spark):
    rows = [("card", "a/b/1", at(day, hour % 24)) for day in range(40) for hour in range(2 if day < 20 else 50)]
    rows += [("card", "1", at(30))] + [(None, "a/b/2", at(day)) for day in range(20, 40)]
    rows += [("card", "a/b/1", at(-1)), ("card", "a/b/1", at(40)), ("wire", "a/b/1", at(50)), ("card", "a/b/1", None)]
    txns = spark.createDataFrame(rows, "channel string, source_file string, transaction_ts timestamp")
    found = {tuple(row) for row in volume_levels(txns, date(0), date(39)).collect()}
    assert found == {
        ("card", "a/b", date(0), date(19), 2.0, None),
        ("card", "a/b", date(20), date(39), 50.0, 24.0),
        ("card", "", date(0), date(39), 1 / 40, None),
        (None, "a/b", date(0), date(19), 0.0, None),
        (None, "a/b", date(20), date(39), 1.0, None),
    }
    assert volume_levels(txns.where("false"), date(0), date(39)).count() == 0
