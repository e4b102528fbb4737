"""Packing of token sequences into as few rows of a fixed length as possible.

Only the number of pieces of each length matters for a plan, and there are no more lengths than
tokens in a sequence, so the plan is made from a small histogram whatever the corpus holds:

1. Large lengths are sorted and cut into groups of equal cardinality, and each is rounded up to
   the largest of its group (linear grouping).
2. For these few sizes, a linear programme over configurations (which sizes share a sequence)
   gives the fewest sequences. Configurations are generated as the programme asks for them.
3. The actual pieces take the places of the rounded ones.
4. Small pieces, and the few large ones that whole configurations leave over, go where they fit
   best, largest first.

Spark numbers the pieces of each length and looks up the place of each number in the plan.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from tokenizers import Tokenizer

from . import words
from .bins import Plan, make_plan
from .frames import stored, unused, with_columns, with_fields
from .subwords import StretchEncoder

#: How byte-level BPE splits words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text of blanks, ASCII without "<" (which may open a special token) and Latin letters.
PLAIN = re.compile("[ -;=-~\u00c0-\u024f]*").fullmatch

#: Bytes of text to encode at once: stretches and ids take many times their size.
ENCODED_BYTES = 1 << 19
#: Equally long pieces are numbered in parts of about so many, which bounds what a task holds.
NUMBERED = 1 << 12


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """The token ids of every text and ``end_id``, cut into pieces of at most ``length``.

    Returns the id column, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length`` and ``ids`` (unsigned little-endian 32-bit numbers). Only the first piece of a
    longer document may be shorter than ``length``. A null text counts as empty. ``tokenizer``
    is the content of a file of the ``tokenizers`` library.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            yield from _cut(batch, encoder, length, end_id)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("id", id_col)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """The pieces of :func:`token_pieces`, ids included, with their places in sequences of ``length`` tokens."""
    return pack(token_pieces(docs, tokenizer, id_col, text_col, length, end_id), capacity=length)


@lru_cache(maxsize=2)
def _encoder(content: str) -> StretchEncoder:
    # A task has a core to itself, and each thread of the tokenizer would hold memory of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(content)
    quick = _same_in_tiktoken(json.loads(content))

    def encode(texts: list[str], opening: bool) -> list:
        if quick is None:
            return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = [quick.encode_ordinary(text) if PLAIN(text) else None for text in texts]
        rest = [k for k, own in enumerate(ids) if own is None]
        found = tokenizer.encode_batch_fast([texts[k] for k in rest], add_special_tokens=False)
        for k, own in zip(rest, found):
            ids[k] = own.ids
        return ids

    return StretchEncoder(encode)


def _same_in_tiktoken(content: dict) -> tiktoken.Encoding | None:
    """The vocabulary in the ``tiktoken`` library, three times as fast on short strings.

    Only for byte-level BPE that splits words by the usual pattern and normalises nothing. It is
    used on plain Latin text, where the two libraries cannot differ in what a letter is.
    """
    splits = content["pre_tokenizer"] or {}
    usual = splits.get("type") == "ByteLevel" and splits.get("use_regex", True)
    if content["normalizer"] or not usual or splits["add_prefix_space"]:
        return None
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {token["content"] for token in content["added_tokens"]}
    vocabulary = content["model"]["vocab"].items()
    ranks = {bytes(map(byte.get, token)): k for token, k in vocabulary if token not in special}
    return tiktoken.Encoding("same", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _cut(batch: pa.RecordBatch, encoder: StretchEncoder, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    for begin, end in words.runs(batch["text"], ENCODED_BYTES):
        yield _pieces(batch.slice(begin, end - begin), encoder, length, end_id)


def _pieces(batch: pa.RecordBatch, encoder: StretchEncoder, length: int, end_id: int):
    ids, offsets = encoder(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
    offsets = offsets + np.arange(len(offsets))
    sizes = np.diff(offsets)
    counts = -(-sizes // length)
    row = np.repeat(np.arange(len(sizes)), counts)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    end = sizes[row] - (counts[row] - 1 - piece) * length
    start = np.maximum(end - length, 0)
    bounds = np.append(offsets[row] + start, len(ids)) * 4
    data = pa.Array.from_buffers(
        pa.large_binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(ids)]
    )
    return pa.RecordBatch.from_arrays(
        [
            batch["id"].take(pa.array(row)),
            pa.array(piece.astype(np.int32)),
            pa.array(start),
            pa.array(end - start),
            data.cast(pa.binary()),
        ],
        names=["id", "piece", "start", "length", "ids"],
    )


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = 1024) -> DataFrame:
    """``pieces`` with the place of each: ``sequence_id`` and ``offset``, both long.

    Pieces of a sequence stand side by side from offset 0 and fill at most ``capacity``. A piece
    whose length is null, below 1 or above ``capacity`` has no place: both are null. Columns of
    these names are replaced. The rows are stored first and shuffled once.
    """
    names = ("draw", "size", "part", "number", "before")
    draw, size, part, number, before = (unused(pieces.columns, x) for x in names)
    pieces = stored(pieces.withColumn(draw, F.rand(7)))
    length = F.col(length_col)
    sized = pieces.withColumn(size, F.when(length.between(1, capacity), length).otherwise(0).cast("int"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in sized.groupBy(size).count().collect():
        counts[row[size]] = row["count"]
    parts = F.lit((1 + counts // NUMBERED).tolist())
    counts[0] = 0
    plan = make_plan(counts, capacity)

    # Number the pieces of each length: inside parts of bounded size, then part after part.
    dealt = sized.withColumn(part, F.floor(F.col(draw) * F.element_at(parts, F.col(size) + 1)).cast("int"))
    own = Window.partitionBy(size, part).orderBy(draw)
    earlier = Window.partitionBy(size).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(size, part).agg(F.count("*").alias(before))
    sizes = sizes.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    # The pieces are dealt by these columns already, so the join doesn't move them again.
    numbered = dealt.withColumn(number, F.row_number().over(own).cast("long") - 1).join(sizes, [size, part])
    numbered = numbered.withColumn(number, F.col(number) + F.col(before))
    numbered = numbered.select(*pieces.drop(draw).columns, number)
    schema = with_fields(
        pieces.drop(draw).schema, [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield with_columns(batch, schema, _places(plan, batch[length_col], batch[number], capacity))

    return numbered.mapInArrow(place, schema)


def _places(plan: Plan, length: pa.Array, number: pa.Array, capacity: int) -> dict:
    length = length.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
    fits = (length >= 1) & (length <= capacity)
    step = int(plan.first.max(initial=0) + plan.count.max(initial=0)) + 1
    key = np.where(fits, length, 0) * step + np.where(fits, number.to_numpy(), 0)
    run = np.searchsorted(plan.length * step + plan.first, key, side="right") - 1
    if not len(plan.length):
        run, plan = np.zeros(len(key), np.int64), Plan(*np.zeros((5, 1), np.int64))
    return {
        "sequence_id": pa.array(plan.sequence[run] + key % step - plan.first[run], mask=~fits),
        "offset": pa.array(plan.offset[run], mask=~fits),
    }
