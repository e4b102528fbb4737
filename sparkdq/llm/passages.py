"""Removal of passages that an earlier document already has.

Every run of ``width`` consecutive words is hashed (Rabin-Karp). Spark brings equal hashes
together, and a document loses each run that also stands in a document with a smaller id.
Overlapping runs merge, so a shared passage goes as one maximal interval.

Hashes travel in packed blocks, one for each run of texts and group of hashes, not as a row
each. Within its texts, a task settles repeats itself and sends on only the smallest id of each
hash, so a passage that a third of all documents share costs one entry per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from . import words
from .frames import part_count, unused, with_columns, with_fields

LAST_ID = (1 << 63) - 1

#: Bytes of text whose repeats a task settles itself; larger runs make fewer, fuller blocks.
SETTLED_BYTES = 8 << 20
#: Bytes of these whose words are held at once; of the rest, only the hashes are.
HASHED_BYTES = 1 << 20

SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
RESULT = [
    StructField("n_words", LongType()),
    StructField("n_removed", LongType()),
    StructField("removed", ArrayType(SPAN)),
    StructField("kept_text", StringType()),
]


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 13
) -> DataFrame:
    """``docs`` with what is left of each text once repeated passages are gone.

    Adds ``n_words``, ``n_removed``, ``removed`` (intervals of word positions, the end not
    included) and ``kept_text`` (the text as it was, without the removed words and the blanks
    after them). Columns of these names are replaced; all other columns stay.

    ``id_col`` must be of an integer type. Repeats are judged on the texts as given, not on what
    is left of them. Repeats inside one document stay, as do rows that share an id. A null id
    counts as larger than every other. A null text has no words and stays null. Texts shorter
    than ``width`` words stay whole.
    """
    part = unused(docs.columns, "part")
    parts = part_count(docs, text_col)
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID))
    repeats = repeated_windows(docs.select(key.alias("id"), F.col(text_col).alias("text")), parts, width)
    schema = with_fields(docs.schema, RESULT)

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        ids, hashes = _entries(found)
        return _cut(texts.drop_columns([part]), ids, hashes, id_col, text_col, width, schema)

    dealt = docs.withColumn(part, F.pmod(key, F.lit(parts)).cast("int"))
    return dealt.groupBy(part).cogroup(repeats.groupBy("part")).applyInArrow(cut, schema)


def repeated_windows(texts: DataFrame, parts: int, width: int) -> DataFrame:
    """Blocks of (id, hash) of every run of words that a smaller id has too, dealt by id."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.runs(batch["text"], SETTLED_BYTES):
                yield from _hash_run(batch.slice(begin, end - begin), parts, width)

    def compared(key: tuple, blocks: pa.Table) -> pa.Table:
        if key[0].as_py():
            return blocks.select(["part", "ids", "hashes"])
        ids, hashes = _entries(blocks)
        order = np.lexsort((ids, hashes))
        ids, hashes = ids[order], hashes[order]
        opens = _changes(hashes)
        smallest = ids[np.flatnonzero(opens)][np.cumsum(opens) - 1]
        later = ids > smallest
        return pa.Table.from_batches(_by_id(ids[later], hashes[later], parts)).select(
            ["part", "ids", "hashes"]
        )

    blocks = texts.mapInArrow(hashed, "settled boolean, part int, ids binary, hashes binary")
    return blocks.groupBy("settled", "part").applyInArrow(
        compared, "part int, ids binary, hashes binary"
    )


def _hash_run(texts: pa.RecordBatch, parts: int, width: int) -> Iterator[pa.RecordBatch]:
    texts = texts.take(pa.array(np.argsort(texts["id"].to_numpy(), kind="stable")))
    found = [
        _window_entries(texts.slice(begin, end - begin), width)
        for begin, end in words.runs(texts["text"], HASHED_BYTES)
    ]
    ids, hashes = (np.concatenate(part) for part in zip(*found))
    del found
    order = np.argsort(hashes, kind="stable")  # ids of equal hashes stay in order
    hashes, ids = hashes[order], ids[order]
    opens = _changes(hashes)
    again = ~opens & _changes(ids)  # a further id with the same hash
    yield from _by_id(ids[again], hashes[again], parts)
    yield from _blocks(False, _hash_part(hashes[opens], parts), ids[opens], hashes[opens])


def _window_entries(texts: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The id and the hash of every run of ``width`` words, in the order of the texts."""
    found = words.find_words(texts["text"])
    whole = words.inside(found.first, width)
    hashes = words.window_hashes(words.hash_spans(found.data, found.starts, found.ends), width)[whole]
    return texts["id"].to_numpy()[words.text_of(found.first)[: len(whole)]][whole], hashes


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    changes = np.ones(len(values), dtype=bool)
    changes[1:] = values[1:] != values[:-1]
    return changes


def _hash_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """A group for each hash, in the order of the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _by_id(ids: np.ndarray, hashes: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    part = ids % parts
    order = np.argsort(part, kind="stable")
    return _blocks(True, part[order], ids[order], hashes[order])


def _blocks(
    settled: bool, part: np.ndarray, ids: np.ndarray, hashes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """One row for each group; ``part`` is in order."""
    begins = np.flatnonzero(_changes(part))
    ends = np.append(begins[1:], len(part))
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(begins), settled)),
            pa.array(part[begins].astype(np.int32)),
            pa.array([words.pack(ids[b:e]) for b, e in zip(begins, ends)], pa.binary()),
            pa.array([words.pack(hashes[b:e]) for b, e in zip(begins, ends)], pa.binary()),
        ],
        names=["settled", "part", "ids", "hashes"],
    )


def _entries(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = [words.unpack(x.as_py(), np.int64) for x in blocks["ids"]]
    hashes = [words.unpack(x.as_py(), np.uint64) for x in blocks["hashes"]]
    return (
        np.concatenate([np.zeros(0, np.int64), *ids]),
        np.concatenate([np.zeros(0, np.uint64), *hashes]),
    )


def _cut(
    table: pa.Table,
    ids: np.ndarray,
    hashes: np.ndarray,
    id_col: str,
    text_col: str,
    width: int,
    schema: StructType,
) -> pa.Table:
    """Results for the texts of one group; ``ids`` and ``hashes`` name its repeated windows."""
    wanted = np.sort(words.mix(ids.view(np.uint64)) ^ hashes)
    pieces = []
    for begin, end in words.runs(table[text_col]):
        rows = table.slice(begin, end - begin).combine_chunks()
        found = words.find_words(rows[text_col])
        own = rows[id_col].cast(pa.int64()).fill_null(LAST_ID).to_numpy()
        covered = _covered(found, own, ids, wanted, width)
        columns = _results(found, covered, rows[text_col])
        pieces.append(with_columns(rows, schema, columns))
    return pa.concat_tables(pieces) if pieces else with_columns(table, schema, _nothing())


def _covered(
    found: words.Words, own: np.ndarray, ids: np.ndarray, wanted: np.ndarray, width: int
) -> np.ndarray:
    """Whether each word lies in a window named in ``wanted``."""
    text = words.text_of(found.first)
    marks = np.zeros(len(text) + 1, dtype=np.int32)
    if len(wanted) and len(text) >= width:
        each = words.hash_spans(found.data, found.starts, found.ends)
        start = np.flatnonzero(
            words.inside(found.first, width) & np.isin(own, ids)[text[: len(text) - width + 1]]
        )
        keys = words.window_hashes(each, width)[start]
        keys ^= words.mix(own.view(np.uint64))[text[start]]
        place = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
        start = start[wanted[place] == keys]
        marks[start] += 1
        marks[start + width] -= 1
    return np.cumsum(marks[:-1]) > 0


def _results(found: words.Words, covered: np.ndarray, given: pa.ChunkedArray) -> dict:
    text = words.text_of(found.first)
    new_text = _changes(text)
    before = np.append(False, covered[:-1])
    opens = np.flatnonzero(covered & (new_text | ~before))
    last = np.append(new_text[1:], True)
    closes = np.flatnonzero(covered & (last | ~np.append(covered[1:], False))) + 1
    # The bytes from the first removed word to the next kept one, or to the end of the text.
    following = np.append(found.starts, len(found.data))[closes]
    drop = np.zeros(len(found.data) + 1, dtype=np.int8)
    drop[found.starts[opens]] += 1
    np.add.at(drop, np.minimum(following, found.texts[text[opens] + 1]), -1)
    keep = np.cumsum(drop[:-1], dtype=np.int8) == 0
    kept = np.append(0, np.cumsum(keep))
    body = found.data[keep]
    offsets = kept[found.texts]
    string = pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(body)]
    )
    first = found.first
    spans = pa.StructArray.from_arrays(
        [
            pa.array((at - first[text[opens]]).astype(np.int32))
            for at in (opens, closes)
        ],
        names=["start", "end"],
    )
    removed = np.append(0, np.cumsum(covered))[first]
    return {
        "n_words": pa.array(np.diff(first)),
        "n_removed": pa.array(np.diff(removed)),
        "removed": pa.ListArray.from_arrays(
            pa.array(np.searchsorted(opens, first).astype(np.int32)), spans
        ),
        "kept_text": pc.if_else(given.is_valid(), string, None).cast(pa.string()),
    }


def _nothing() -> dict:
    return _results(words.find_words(pa.array([], pa.string())), np.zeros(0, bool), pa.chunked_array([[]], pa.string()))
