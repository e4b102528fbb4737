"""Exact nearest-rank quantiles against sorting in Python."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from sparkdq.operators.quantile import nearest_rank


def brute(values, q):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    k = max(1, math.ceil(Fraction(q) * len(vals)))
    return vals[min(k, len(vals)) - 1]


@pytest.mark.parametrize("max_exact_rows", [1 << 20, 50])
def test_grouped_matches_sorting(spark, max_exact_rows):
    rnd = random.Random(7)
    rows = []
    # one hot group holds most rows, with many ties and a heavy tail
    for _ in range(3000):
        rows.append(("hot", Decimal(rnd.choice([1, 1, 1, 5, 10, 10000, rnd.randint(1, 10**6)])) / 100))
    for g in ("a", "b"):
        for _ in range(rnd.randint(1, 40)):
            rows.append((g, Decimal(rnd.randint(-500, 500)) / 100))
    rows += [("a", None), ("nulls_only", None), ("one", Decimal("3.50"))]
    df = spark.createDataFrame(rows, "g string, v decimal(18,2)")
    for q in (0.5, 0.99, 1.0, 0.0):
        got = {r["g"]: r["v"] for r in nearest_rank(df, "v", q, ["g"], max_exact_rows=max_exact_rows).collect()}
        want = {}
        for g in {r[0] for r in rows}:
            b = brute([v for k, v in rows if k == g], q)
            if b is not None:
                want[g] = b
        assert got == want, q


def test_ungrouped_and_empty(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)], "v double")
    assert nearest_rank(df, "v", 0.99, max_exact_rows=10).first()["v"] == 99.0
    empty = spark.createDataFrame([], "v double")
    assert nearest_rank(empty, "v", 0.5).collect() == []
