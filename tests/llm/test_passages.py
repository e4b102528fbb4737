import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkdq.llm import passages
from sparkdq.llm.passages import remove_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def kept_words(rows, width):
    """Brute force over (id, text) pairs: the words that stay, for each row."""
    smallest = {}
    for key, text in rows:
        found = WORD.findall(text or "")
        for i in range(len(found) - width + 1):
            window = tuple(found[i : i + width])
            smallest[window] = min(smallest.get(window, key), key)
    out = []
    for key, text in rows:
        found = WORD.findall(text or "")
        gone = set()
        for i in range(len(found) - width + 1):
            if smallest[tuple(found[i : i + width])] < key:
                gone.update(range(i, i + width))
        out.append((key, [w for i, w in enumerate(found) if i not in gone], len(gone)))
    return sorted(out)


@pytest.mark.parametrize("width", [3, 5])
def test_equals_brute_force(spark, invented_texts, width):
    texts = [None, "", "a", *invented_texts(120, 5), "ä ö ü " * 5, "x ä ö ü ä ö ü y"]
    texts += texts[5:9]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = sorted(
        (r.doc_id, WORD.findall(r.kept_text or ""), r.n_removed)
        for r in remove_repeated_passages(docs, width=width).collect()
    )
    assert got == kept_words(rows, width)


def test_clean_text_stays_and_intervals_are_maximal(spark):
    shared = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame(
        [(1, f"first\n{shared}  end"), (2, f"other  {shared}\n\ntail here"), (3, " kept  as\nis ")],
        "doc_id int, text string",
    )
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert got[1].kept_text == f"first\n{shared}  end"
    assert got[3].kept_text == " kept  as\nis " and got[3].removed == []
    assert got[2].kept_text == "other  tail here"
    assert [tuple(x) for x in got[2].removed] == [(1, 21)]


def test_odd_rows(spark):
    text = " ".join("abcdefghijklmnop")
    rows = [(None, text, 1), (7, text, 2), (7, text, 2), (7, f"z {text}", 3), (9, None, 4)]
    docs = spark.createDataFrame(rows, "id long, body string, part int")
    docs = docs.withColumns({"hashes": F.lit("x"), "kept_text": F.lit(0), "ids": F.lit(None)})
    out = remove_repeated_passages(docs, "id", "body", 13)
    got = sorted((r.part, r.n_removed, r.kept_text, r.hashes) for r in out.collect())
    assert got == [
        (1, 16, "", "x"), (2, 0, text, "x"), (2, 0, text, "x"), (3, 0, f"z {text}", "x"), (4, 0, None, "x")
    ]
    empty = remove_repeated_passages(docs.limit(0), "id", "body")
    assert empty.count() == 0 and empty.columns[-1] == "kept_text"


def test_hashing_holds_few_bytes_for_each_byte_of_text():
    """Texts made up of numbers; NumPy reports its arrays to tracemalloc."""
    text = " ".join(map(str, range(100_000, 101_000)))
    texts = pa.RecordBatch.from_pydict({"id": np.arange(1000)[::-1], "text": [text] * 1000})
    tracemalloc.start()
    blocks = list(passages._hash_run(texts, 67, 13))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(len(block) for block in blocks) and peak < 14 * texts["text"].nbytes
