import random
import re
from collections import Counter, defaultdict

import pytest

from sparkdq.llm import divergence as module
from sparkdq.llm.divergence import source_divergences
from sparkdq.llm.queries import vocabulary_divergences

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {capital: capital + 32 for capital in range(65, 91)}


def brute_force(docs, least, top):
    counts, having = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = Counter(TERM.findall((text or "").translate(SMALL)))
        counts[lang or "", source or ""].update(found)
        having[lang or ""].update(found.keys())
    out = set()
    for lang, frequency in having.items():
        kept = [term for term, n in frequency.items() if n >= least]
        own = {source: c for (other, source), c in counts.items() if other == lang}

        def shares(count):
            total = sum(count[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 10**9 * (count[term] + 5) // total for term in kept}

        share = {source: shares(c) for source, c in own.items()}
        whole = shares(sum(own.values(), Counter()))
        for source, p in share.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), s) for s, q in share.items() if s != source]
            terms = [(whole[t] - p[t], t) for t in kept if own[source][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                order = sorted(found, key=lambda x: (x[0], x[1].encode()))[:most]
                out |= {(lang, source, part, item, -below, k) for k, (below, item) in enumerate(order, 1)}
    return out


def result(df):
    rows = [tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:  # many shards, matrices of a few rows, partial counts passed on early
        monkeypatch.setattr(module, "SHARD_TERMS", 5)
        monkeypatch.setattr(module, "CELLS", 8)
        monkeypatch.setattr(module, "HELD", 10)
    pick = random.Random(4)
    vocabulary = ["the", "THE", "Été", "é", "ÉTÉ", "naïve", "日本", "x1y", "don't", "a_b", "zz", " ", "q"]
    docs = [
        (" ".join(pick.choices(vocabulary, k=pick.randint(0, 30))), pick.choice(["en", "fr", None]), pick.choice("abcd"))
        for _ in range(300)
    ]
    docs += [(None, "en", None), ("", "xx", "lonely"), ("12 34", "yy", "a"), ("rare", "yy", "b"), docs[0], docs[0]]
    table = spark.createDataFrame([(*row, 1) for row in docs], "text string, lang string, source string, n int")
    assert result(source_divergences(table.repartition(3), least=6, top=4)) == brute_force(docs, 6, 4)
    assert source_divergences(table.limit(0)).count() == 0


def test_shares_stay_exact_for_large_counts():
    count, total = 3 * 10**14 + 7, 9 * 10**14 + 1
    assert module.shares(module.np.array([count]), total, 11)[0] == 1 + 10**9 * (count + 5) // (total + 55)


def test_query_on_example_documents(spark, data_dir):
    source = str(data_dir / "sf0.01")
    docs = spark.read.parquet(f"{source}/documents.parquet").select("text", "lang", "source").collect()
    assert result(vocabulary_divergences(spark, source)) == brute_force(map(tuple, docs), 30, 50)
