import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkdq.llm.quality import BUCKETS, judge_quality, learn_ratio

WORD = re.compile("[^\x20\x09-\x0d]+")


def counts(text):
    text = text or ""
    found = WORD.findall(text)
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in lines
            lines.add(line)
    failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
    return (
        len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text)), again, len(repeated), failed
    )


def test_counts_equal_brute_force(spark, invented_texts):
    texts = [None, "", "\n\n", "a b\na b\n a b\na b", "x\r\nx\r\nx", "é é é é #|", "same\nsame", "a\n"]
    texts += invented_texts(150, 12, longest=120, words="ab#é<")
    rows = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id int, text string, ratio int")
    got = {r[0]: tuple(r)[1:7] for r in judge_quality(rows.repartition(4), np.zeros(BUCKETS)).collect()}
    assert got == {k: counts(t) for k, t in enumerate(texts)}
    assert judge_quality(rows.limit(0), np.zeros(BUCKETS)).count() == 0


def test_texts_unlike_trusted_ones_are_dropped(spark):
    import random

    pick = random.Random(2)
    good, bad = [f"w{i}" for i in range(40)], [f"junk{i}%" for i in range(40)]
    text = lambda pool: " ".join(pick.choices(pool, k=120))
    rows = [(k, text(bad if k % 5 == 0 else good)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    trusted = docs.where("doc_id % 5 <> 0 and doc_id % 7 <> 0").select("doc_id")
    ratio = learn_ratio(docs, trusted)
    kept = {r.doc_id: r.kept for r in judge_quality(docs, ratio).collect()}
    assert kept == {k: k % 5 != 0 for k in range(400)}
    assert not learn_ratio(docs.limit(0), trusted.limit(0)).any()


def test_every_trusted_text_counts(spark):
    size = 25000
    docs = spark.range(size + 1).select(F.col("id").alias("doc_id"), F.when(F.col("id") < size, "a").otherwise("b").alias("text"))
    ratio = np.sort(learn_ratio(docs, docs.where(F.col("doc_id") < size).select("doc_id")))
    # Only "b" is rarer among trusted texts; for "a" and unseen words just the totals differ.
    assert ratio[1:] == pytest.approx(np.log((size + 1 + BUCKETS) / (size + BUCKETS)), abs=1e-12)
    assert ratio[0] < -0.6
