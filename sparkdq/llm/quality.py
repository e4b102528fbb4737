"""Quality rules: simple counts, and how much a text's n-grams look like those of trusted texts.

Words and pairs of neighbouring words are hashed into a fixed number of buckets. One multinomial
over the buckets is counted from all documents, another from trusted ones. The mean over a text's
n-grams of the logarithm of their ratio says which of the two the text resembles, whatever its
length. A fixed threshold decides, so equal texts always fare alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from . import words

BUCKETS = 1 << 14
#: Texts of fewer words, or with more than half of their words in repeated windows, fail.
LEAST_WORDS, WINDOW = 50, 3
#: Mean log-likelihood ratio that a text must reach.
THRESHOLD = -0.05

IS_SYMBOL = np.zeros(256, dtype=bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _ngrams(found: words.Words, each: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket and the text of every word and every pair of words in one text."""
    text = words.text_of(found.first)
    pairs = np.flatnonzero(words.inside(found.first, 2))
    hashes = np.concatenate([each, words.window_hashes(each, 2)[pairs]])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([text, text[pairs]])


def _hashes(found: words.Words) -> np.ndarray:
    return words.hash_spans(found.data, found.starts, found.ends, lower=True)


def learn_ratio(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> np.ndarray:
    """The logarithm of trusted against raw probability for every bucket.

    All of ``docs`` are counted as raw texts, and all whose ids ``trusted`` has as the target.
    """
    target = trusted.select(F.col(id_col).alias("target_id")).distinct()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Tables of ids are hashed in each task, so the texts are neither sorted nor held.
    rows = rows.join(target.hint("shuffle_hash"), F.col("id") == F.col("target_id"), "left")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for begin, end in words.runs(batch["text"]):
                part = batch.slice(begin, end - begin)
                found = words.find_words(part["text"])
                bucket, text = _ngrams(found, _hashes(found))
                is_target = part["target_id"].is_valid().to_numpy(zero_copy_only=False)
                counts[0] += np.bincount(bucket, minlength=BUCKETS)
                counts[1] += np.bincount(bucket[is_target[text]], minlength=BUCKETS)
        columns = [np.arange(BUCKETS, dtype=np.int32), *counts]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["bucket", "raw", "target"])

    parts = rows.select("text", "target_id").mapInArrow(counted, "bucket int, raw long, target long")
    total = parts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    table = total.toArrow().sort_by("bucket")
    if not len(table):
        return np.zeros(BUCKETS)
    raw, target = (table[name].to_numpy() + 1.0 for name in ("raw", "target"))
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


RESULT = StructType(
    [StructField(name, LongType()) for name in COUNTS]
    + [StructField("base_failed", BooleanType()), StructField("ratio", DoubleType()), StructField("kept", BooleanType())]
)


def judge_quality(
    docs: DataFrame,
    ratio: np.ndarray,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The id column, counts, ``base_failed``, ``ratio`` and ``kept`` of every text.

    ``word_chars``: characters in words; ``n_symbols``: characters of ``#*$%&|<>``;
    ``n_dup_lines``: lines with a word that equal an earlier line; ``n_repeat_words``: words in
    windows of three words that the text has twice or more. A null text has no words, and a text
    without words has the ratio 0 and fails.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.runs(batch["text"]):
                yield _judged(batch.slice(begin, end - begin), ratio, threshold)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([rows.schema["id"], *RESULT])
    return rows.mapInArrow(judged, schema).withColumnRenamed("id", id_col)


def _judged(rows: pa.RecordBatch, ratio: np.ndarray, threshold: float) -> pa.RecordBatch:
    found = words.find_words(rows["text"])
    size, row = len(rows), words.text_of(found.first)
    bucket, text = _ngrams(found, _hashes(found))
    mean = np.bincount(text, ratio[bucket], size) / np.maximum(np.bincount(text, minlength=size), 1)

    def by_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[found.texts])

    in_word = ~words.IS_BLANK[found.data] & ((found.data & 0xC0) != 0x80)
    repeated = _in_repeated_windows(found, row)
    counts = {
        "n_words": np.diff(found.first),
        "word_chars": by_text(in_word),
        "n_symbols": by_text(IS_SYMBOL[found.data]),
        "n_dup_lines": _repeated_lines(found, size),
        "n_repeat_words": np.bincount(row[repeated], minlength=size),
    }
    failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
    columns = [*(counts[name].astype(np.int64) for name in COUNTS), failed, mean, ~failed & (mean >= threshold)]
    return pa.RecordBatch.from_arrays(
        [rows["id"], *map(pa.array, columns)], names=["id", *(field.name for field in RESULT)]
    )


def _seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key equals an earlier one, and whether it equals any other."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, other = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    earlier[order[1:]] = same
    other[order[1:]] |= same
    other[order[:-1]] |= same
    return earlier, other


def _in_repeated_windows(found: words.Words, row: np.ndarray) -> np.ndarray:
    exact = words.hash_spans(found.data, found.starts, found.ends)
    start = np.flatnonzero(words.inside(found.first, WINDOW))
    keys = words.window_hashes(exact, WINDOW)[start] ^ words.mix(row[start].astype(np.uint64))
    covered = np.zeros(len(row), dtype=bool)
    start = start[_seen_before(keys)[1]]
    for k in range(WINDOW):
        covered[start + k] = True
    return covered


def _repeated_lines(found: words.Words, size: int) -> np.ndarray:
    breaks = np.flatnonzero(found.data == 0x0A)
    filled = found.texts[:-1][np.diff(found.texts) > 0]
    starts = np.union1d(filled, breaks + 1)
    starts = starts[starts < len(found.data)]
    # A line ends before its line feed, or where the text does.
    ends = np.append(starts[1:], len(found.data))
    ends = np.where(found.data[ends - 1] == 0x0A, ends - 1, ends) if len(starts) else ends[:0]
    has_word = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    text = np.searchsorted(found.texts, starts, side="right") - 1
    keys = words.hash_spans(found.data, starts, ends) ^ words.mix(text.astype(np.uint64))
    return np.bincount(text[_seen_before(keys)[0]], minlength=size)
