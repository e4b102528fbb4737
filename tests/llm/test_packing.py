import os
import tracemalloc
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkdq.llm.bins import make_plan
from sparkdq.llm.packing import _cut, _encoder, pack, token_pieces


@pytest.fixture(scope="module")
def tokenizer():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


ODD = [
    None, "", " ", "  ", "a  b", "a   b c", " x", "a  b", "a  b", "é è  ê\u0085 x", "日本 語 x",
    "a <|endoftext|> b", "it's 'll  do\n \n x ", "ab \n c", "😀 😀 a", "1 2 34", "ß ü", "a\x1c b \x1cc",
]


def test_ids_equal_whole_texts(tokenizer, invented_texts):
    texts = ODD + invented_texts(200, 8, words="aeé's,.1 ")
    plain = Tokenizer.from_str(tokenizer)
    ids, offsets = _encoder(tokenizer)(pa.array(texts))
    got = [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_pieces_join_to_documents(spark, tokenizer, invented_texts):
    texts = [None, "", *invented_texts(60, 2), "word " * 700]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    pieces = token_pieces(docs, tokenizer, length=16).orderBy("doc_id", "piece").collect()
    plain = Tokenizer.from_str(tokenizer)
    joined = defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(joined[p.doc_id]) and p.length == len(ids) <= 16
        assert p.piece == 0 or p.length == 16
        joined[p.doc_id] += ids
    assert dict(joined) == {
        k: plain.encode(t or "", add_special_tokens=False).ids + [2] for k, t in enumerate(texts)
    }
    one = spark.range(1).select(F.crc32(F.lit(b"ab")).alias("c")).first().c
    assert one == zlib.crc32(b"ab")


def test_encoding_holds_few_bytes_for_each_byte_of_text(tokenizer):
    """Texts made up of numbers; NumPy reports its arrays to tracemalloc."""
    text = " ".join(map(str, range(100_000, 100_300)))
    texts = pa.RecordBatch.from_pydict({"id": range(2000), "text": [text] * 2000})
    encoder = _encoder(tokenizer)
    tracemalloc.start()
    tokens = sum(sum(pieces["length"].to_pylist()) for pieces in _cut(texts, encoder, 1024, 2))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tokens > 600_000 and peak < 4 * texts["text"].nbytes


def check_gapless(rows, capacity):
    filled = defaultdict(list)
    for length, sequence, offset in rows:
        filled[sequence].append((offset, length))
    for own in filled.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(filled)


def test_plan_is_near_the_least_number_of_sequences():
    pick = np.random.default_rng(3)
    for lengths in (pick.integers(1, 101, 20000), pick.integers(25, 40, 9000), np.full(500, 33), [100] * 7 + [1]):
        counts = np.bincount(lengths, minlength=101)
        plan = make_plan(counts, 100)
        rows = [
            (length, sequence + k, offset)
            for length, _, count, sequence, offset in zip(*plan)
            for k in range(count)
        ]
        assert sorted(r[0] for r in rows) == sorted(lengths)
        least = max(-(-int(np.sum(lengths)) // 100), int((np.asarray(lengths) > 50).sum()), len(lengths) // 3 * (min(lengths) > 25))
        assert check_gapless(rows, 100) <= least * 1.03 + 2


def test_every_row_gets_its_own_place(spark):
    pick = np.random.default_rng(5)
    lengths = [int(x) for x in pick.integers(1, 33, 900)] + [32] * 400
    rows = [(k, n, "same") for k, n in enumerate(lengths)] + [(1, None, "x"), (2, 0, "x"), (3, 33, "x")]
    pieces = spark.createDataFrame(rows, "part int, length int, offset string").repartition(6)
    got = pack(pieces, capacity=32)
    assert got.columns == ["part", "length", "sequence_id", "offset"]
    got = got.collect()
    assert len(got) == len(rows)
    placed = [(r.length, r.sequence_id, r.offset) for r in got if r.sequence_id is not None]
    assert sorted(p[0] for p in placed) == sorted(lengths)
    assert check_gapless(placed, 32) <= sum(lengths) / 32 * 1.03 + 2
    assert pack(pieces.limit(0)).count() == 0
