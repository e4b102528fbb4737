import re

import pytest
import xxhash
from pyspark.sql import functions as F

from sparkdq.llm.components import connected_components
from sparkdq.llm.simhash import fingerprint, keep_first, links, near_duplicates


def plain_fingerprint(text, shingle=4):
    small = "".join(c.lower() if c.isascii() else c for c in text or "")
    found = re.findall("[^\x20\x09-\x0d]+", small)
    if not found:
        return 0
    shingles = [" ".join(found[i : i + shingle]) for i in range(max(len(found) - shingle + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(keys, linked):
    """Brute force: the smallest key that each key reaches."""
    root = {k: k for k in keys}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {k: find(k) for k in keys}


def test_fingerprints_equal_the_definition(spark, invented_texts):
    texts = [None, "", " \n", "One", "É Ä x", "a b c", "A b\tc  d e", *invented_texts(40, 3)]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    one = spark.range(1).select(F.xxhash64(F.lit("a b c")).alias("h")).first().h
    assert one % 2**64 == xxhash.xxh64_intdigest("a b c", 42)


def test_links_connect_what_brute_force_connects(spark):
    import random

    pick = random.Random(4)
    prints = {0, 2**63, 2**64 - 1}
    for _ in range(60):
        seed = pick.getrandbits(64)
        prints.add(seed)
        for _ in range(pick.choice([0, 0, 1, 12])):
            flips = sum(1 << p for p in pick.sample(range(64), pick.randint(1, 6)))
            prints.add(seed ^ flips)
    signed = sorted(p - 2**64 if p >> 63 else p for p in prints)
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4]
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = {(r.a, r.b) for r in links(rows, 4).collect()}
    assert all(((a ^ b) % 2**64).bit_count() <= 4 for a, b in found)
    assert components(signed, found) == components(signed, near)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (300, 200), (400, 400)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = components({x for e in edges for x in e} - {400}, edges[:-1])
    assert {r.node: r.component for r in got} == expected
    assert len(got) == len({r.node for r in got})


def test_groups_and_odd_rows(spark):
    base = " ".join(f"word{i % 89}x{i}" for i in range(900))
    apart = lambda text: (fingerprint(base) ^ fingerprint(text)).bit_count()
    near = next(t for k in range(900) if 0 < apart(t := base.replace(f"x{k} ", "other ")) <= 4)
    rows = [(5, base), (3, near), (9, base.upper()), (4, "alone in here"), (8, None), (6, ""), (None, base), (None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit(0))
    got = {(r.id, r.component) for r in near_duplicates(docs).collect()}
    assert got == {(5, 3), (3, 3), (9, 3), (4, 4), (8, 6), (6, 6), (None, 3), (None, None)}
    kept = keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 4, 6, None, None]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_odd_distances_are_refused(spark):
    with pytest.raises(ValueError):
        links(spark.createDataFrame([], "fingerprint long"), 3)
