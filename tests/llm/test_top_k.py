import random

import pytest

from sparkdq.llm import top_k as module
from sparkdq.llm.top_k import top_k


def brute_force(queries, candidates, k):
    out = set()
    for query, left in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(left, right)), key)
            for key, right in candidates
            if key != query and len(left) == len(right)
        )
        out |= {(query, rank, key, -below) for rank, (below, key) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize("largest", [3, 2**30])
def test_equals_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(module, "CANDIDATES", 8)
    monkeypatch.setattr(module, "QUERIES", 10)
    pick = random.Random(largest)
    rows = [(key, [pick.randint(-largest, largest) for _ in range(4)]) for key in range(400)]
    rows += [(key, [1, 1, 1, 1]) for key in range(400, 460)] + [(500, [1, 2]), (501, [3, 4])]
    odd = [(600, None), (601, [1, None, 1, 1]), (None, [1, 1, 1, 1])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<long>")
    queries = [row for row in rows if row[0] % 10 == 0]
    got = top_k(table.where("id % 10 = 0 or id is null"), table, 5).collect()
    assert {tuple(r) for r in got} == brute_force(queries, rows, 5)
    assert len(got) == len(set(got))
    assert top_k(table.limit(0), table).count() == 0 == top_k(table, table.limit(0)).count()
