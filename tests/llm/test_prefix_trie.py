import random
from hashlib import sha256

import pytest

from sparkdq.llm import prefix_trie as module
from sparkdq.llm.prefix_trie import conversation_trie, end_digests


def brute_force(conversations):
    members, ends = {}, {}
    for key, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(key)
        ends.setdefault(path, []).append(key)
    out = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        parent = min(members[path[:-1]]) if path else None
        digest = sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()
        out.append((min(own), len(path), parent, len(own), len(children), len(leaves), saved, digest))
    return sorted(out, key=str)


def result(spark, conversations):
    table = spark.createDataFrame(
        [(key, [(*turn, 0) for turn in turns] if turns is not None else None, "x") for key, turns in conversations],
        "conv_id long, turns array<struct<role: string, text: string, high: int>>, first string",
    )
    nodes, ends = conversation_trie(table.repartition(5))
    digests = {(r["high"], r["low"]): r["digest"] for r in end_digests(ends).collect()}
    none = sha256(b"").hexdigest()
    columns = ("first", "depth", "parent_first", "n", "children", "leaves", "saved")
    rows = [(*(r[c] for c in columns), digests.get((r["high"], r["low"]), none)) for r in nodes.collect()]
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard", [3, 4096])
def test_equals_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(module, "SHARD_CONVERSATIONS", shard)
    pick = random.Random(shard)
    # Turns made up for the test; few texts, so that conversations share beginnings and repeat.
    texts = ["hi", "", None, "ünï 日本", "b" * 40]
    conversations = [
        (key, [(pick.choice(["user", "bot", None]), pick.choice(texts)) for _ in range(pick.choice([0, 1, 2, 2, 5]))])
        for key in range(-20, 100)
    ]
    conversations += [(200, None), (7, conversations[3][1]), (300, [("user", "hi")] * 60), (301, [("user", "hi")] * 61)]
    assert result(spark, conversations) == brute_force(conversations)


def test_rows_without_id_and_empty_tables(spark):
    assert result(spark, [(None, [("user", "hi")])]) == []
    assert result(spark, [(5, None)]) == brute_force([(5, None)])
