import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkdq.llm import windows as module
from sparkdq.llm.queries import documents_in_windows
from sparkdq.llm.windows import balance, fill_windows, pack_windows

FILE = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("count", [1, 7, 300])
def test_windows_are_full_or_a_power_of_two(count):
    sizes = np.random.default_rng(count).integers(1, 150, count)
    pieces = fill_windows(sizes, 64)
    filled = np.bincount(pieces.window, pieces.length).astype(int)
    assert all(0 < n <= 64 and n & (n - 1) == 0 for n in filled)
    assert (filled < 64).sum() <= 6
    for group, begin in ((pieces.window, pieces.offset), (pieces.document, pieces.start)):
        at = dict.fromkeys(set(group.tolist()), 0)
        for k in np.lexsort((begin, group)):
            assert begin[k] == at[group[k]]
            at[group[k]] += pieces.length[k]
        if group is pieces.document:
            assert [at[k] for k in range(count)] == sizes.tolist()


def test_differencing_balances_better_than_dealing_in_order():
    sizes = np.random.default_rng(3).integers(1, 1000, 400)
    sums = np.bincount(balance(sizes, 20), sizes)
    assert np.ptp(sums) <= 5
    # The classic example: 8, 7, 6, 5 and 4 in two windows; differencing ends with a gap of 2.
    assert sorted(np.bincount(balance(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])) == [14, 16]


def test_pieces_hold_the_tokens_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_TEXTS", 5)
    texts = ["", None, "Hello  World", " Ünïcodé ΣΑΣ", "<|endoftext|> it's 12 o'clock", "x y " * 900, "Hi", "Hi"]
    texts += ["a ́b", " x y z\t\n w", "İstanbul ǅ ﬁ", "日本語 テスト"]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)] + [(None, "lost", "x")],
                                 "doc_id long, text string, ids string").coalesce(2)
    rows = pack_windows(docs, FILE.read_text(), capacity=128).collect()
    tokenizer = Tokenizer.from_file(str(FILE))
    for key, text in [*enumerate(texts), (None, "lost")]:
        own = sorted((r for r in rows if r["doc_id"] == key), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert {r["doc_tokens"] for r in own} == {len(ids)}
        assert [r["start"] for r in own] == [sum(x["length"] for x in own[:k]) for k in range(len(own))]
    assert pack_windows(docs.limit(0), FILE.read_text()).count() == 0
    with pytest.raises(ValueError):
        pack_windows(docs, FILE.read_text(), capacity=100)


def test_query_on_example_documents(spark, data_dir):
    source = str(data_dir / "sf0.001")
    rows = documents_in_windows(spark, source).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(str(FILE))
    filled, ids = {}, {}
    for r in rows:
        if r["doc_id"] not in ids:
            own = tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
            ids[r["doc_id"]] = np.array(own, "<u4")
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(own[r["start"] : r["start"] + r["length"]].tobytes())
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert ids.keys() == texts.keys()
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values()))
    for places in filled.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        size = sum(n for _, n in places)
        assert size <= 4096 and size & (size - 1) == 0
