"""Packing of token sequences into full windows by multiway differencing.

Documents may be cut anywhere, so each Spark task packs the documents it reads, in blocks of
bounded size, and no token is shuffled. In a block:

1. Documents longer than a window fill windows of their own; their rests go on.
2. The rests are dealt to as many windows as they can fill. Each rest starts as a partial partition
   with one filled window. The two partial partitions with the widest spreads are merged again and
   again (the method of Karmarkar and Karp), the fullest windows of one with the emptiest of the
   other, until one partition with nearly equal windows remains.
3. What exceeds the capacity of a window is cut off. It fills the small gaps of the others, and
   further windows are opened for what is left. Their lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words
from .subwords import StretchEncoder
from .word_encoder import string_encoder

#: A block ends after so many tokens or documents. Its last, short windows are few among its others.
BLOCK_TOKENS, BLOCK_TEXTS = 1 << 21, 1 << 14
#: Windows that one task may number.
TASK_WINDOWS = 1 << 33


class Pieces(NamedTuple):
    """Pieces of documents with their places; ``start`` counts the document's tokens before it."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    window: np.ndarray
    offset: np.ndarray


def pack_windows(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    end_id: int = 2,
) -> DataFrame:
    """The token ids of every text and ``end_id``, cut into pieces that fill windows of ``capacity``.

    Returns the id column, ``start``, ``length`` and ``ids`` of each piece (unsigned little-endian
    32-bit numbers), ``doc_tokens`` (all ids of its document), ``sequence_id`` and ``offset``. Every
    window is full or has a power of two as its length; ``capacity`` must be a power of two itself.
    A null text counts as empty, and so has ``end_id`` alone. Repeated and null ids are packed like
    others. ``tokenizer`` is the content of a file of the ``tokenizers`` library.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        opened = TaskContext.get().partitionId() * TASK_WINDOWS
        for names, ids, sizes in _blocks(batches, encoder, end_id):
            pieces = fill_windows(sizes, capacity)
            yield _rows(names, ids, sizes, pieces, opened)
            opened += int(pieces.window.max()) + 1

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


@lru_cache(maxsize=2)
def _encoder(content: str) -> StretchEncoder:
    return StretchEncoder(string_encoder(content))


def _blocks(batches, encoder: StretchEncoder, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, all token ids end to end and the number of tokens of each document."""
    block: list[tuple] = []
    tokens = texts = 0
    for batch in batches:
        for begin, end in words.runs(batch["text"]):
            ids, offsets = encoder(batch["text"][begin:end])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            block.append((batch["id"][begin:end], ids, np.diff(offsets) + 1))
            tokens, texts = tokens + len(ids), texts + end - begin
            if tokens >= BLOCK_TOKENS or texts >= BLOCK_TEXTS:
                yield _joined(block)
                block, tokens, texts = [], 0, 0
    if block:
        yield _joined(block)


def _joined(block: list[tuple]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    names, ids, sizes = zip(*block)
    return pa.concat_arrays(names), np.concatenate(ids), np.concatenate(sizes)


def _rows(names: pa.Array, ids: np.ndarray, sizes: np.ndarray, pieces: Pieces, opened: int) -> pa.RecordBatch:
    """The pieces in order of their tokens, which therefore stay where they are."""
    begins = (np.cumsum(sizes) - sizes)[pieces.document] + pieces.start
    order = np.argsort(begins)
    document, start, length, window, offset = (column[order] for column in pieces)
    bounds = np.append(begins[order], len(ids)) * 4
    data = pa.Array.from_buffers(pa.large_binary(), len(order), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
    columns = {
        "id": names.take(pa.array(document)),
        "start": pa.array(start),
        "length": pa.array(length),
        "ids": data.cast(pa.binary()),
        "doc_tokens": pa.array(sizes[document]),
        "sequence_id": pa.array(window + opened),
        "offset": pa.array(offset),
    }
    return pa.RecordBatch.from_pydict(columns)


def fill_windows(sizes: np.ndarray, capacity: int) -> Pieces:
    """Cut documents of these sizes, all at least 1, into pieces that fill windows; see the module."""
    whole, rest = np.divmod(sizes.astype(np.int64), capacity)
    long = np.repeat(np.arange(len(sizes)), whole)
    turn = np.arange(len(long)) - np.repeat(np.cumsum(whole) - whole, whole)
    full = Pieces(long, turn * capacity, np.full(len(long), capacity), np.arange(len(long)), np.zeros_like(long))

    left = np.flatnonzero(rest)
    count = int(rest.sum()) // capacity
    window = balance(rest[left], count)
    order = np.lexsort((rest[left], window))  # the longest rest comes last, where a window is cut
    left, window = left[order], window[order]
    length = rest[left]
    sums = np.bincount(window, length, minlength=count).astype(np.int64) if count else np.zeros(0, np.int64)
    offset = np.cumsum(length) - length - (np.cumsum(sums) - sums)[window] if count else np.zeros_like(length)
    kept = np.clip(capacity - offset, 0, length) if count else np.zeros_like(length)
    start = whole[left] * capacity
    held = kept > 0
    placed = Pieces(left[held], start[held], kept[held], window[held] + len(long), offset[held])

    # The cut-off tokens in a row, and the places for them in a row: gaps, then further windows.
    over = np.flatnonzero(length - kept)
    excess = (length - kept)[over]
    gap = np.flatnonzero(sums < capacity)
    more = [1 << bit for bit in range(capacity.bit_length(), -1, -1) if (int(rest.sum()) % capacity) >> bit & 1]
    room = np.concatenate([capacity - sums[gap], np.array(more, dtype=np.int64)])
    place = np.concatenate([gap, count + np.arange(len(more))]) + len(long)
    filled = np.concatenate([sums[gap], np.zeros(len(more), dtype=np.int64)])
    ends, closes = np.cumsum(excess), np.cumsum(room)
    cuts = np.union1d(ends, closes)
    begins = np.append(0, cuts)[:-1]
    source, target = np.searchsorted(ends, begins, side="right"), np.searchsorted(closes, begins, side="right")
    moved = Pieces(
        left[over[source]],
        (start + kept)[over[source]] + begins - (ends - excess)[source],
        cuts - begins,
        place[target],
        filled[target] + begins - (closes - room)[target],
    )
    return Pieces(*map(np.concatenate, zip(full, placed, moved)))


def balance(sizes: np.ndarray, count: int) -> np.ndarray:
    """The window of each size when they are dealt to ``count`` windows with sums as equal as can be."""
    joined = np.arange(len(sizes))  # another size in the same window, or itself
    if not count or not len(sizes):
        return np.zeros(len(sizes), dtype=np.int64)
    # A partial partition: its spread, a number to tell ties apart, the sums of its windows that
    # hold something, largest first, and one size in each of them.
    heap = [(-int(n) if count > 1 else 0, k, np.array([n]), np.array([k])) for k, n in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, name, sums, member = heapq.heappop(heap)
        _, _, other, guest = heapq.heappop(heap)
        shared = max(len(sums) + len(other) - count, 0)
        own, alone = len(sums) - shared, len(other) - shared
        joined[guest[alone:]] = member[own:][::-1]
        sums = np.concatenate([sums[:own], sums[own:] + other[alone:][::-1], other[:alone]])
        member = np.concatenate([member, guest[:alone]])
        order = np.argsort(-sums, kind="stable")
        sums, member = sums[order], member[order]
        least = int(sums[-1]) if len(sums) == count else 0
        heapq.heappush(heap, (least - int(sums[0]), name, sums, member))
    while (joined != joined[joined]).any():
        joined = joined[joined]
    window = np.zeros(len(sizes), dtype=np.int64)
    window[heap[0][3]] = np.arange(len(heap[0][3]))
    return window[joined]
