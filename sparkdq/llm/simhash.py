"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has a bit set where more than half of the text's shingle hashes have it. Two
fingerprints at distance ``d`` meet halfway: each can reach some common value by flipping half
of ``d`` bits. So every fingerprint emits the whole ball of values within half the largest
distance, and equal values bring partners together. All fingerprints that emit one value are
within the full distance of each other, so linking each to the smallest among them loses no
connection and needs no list of pairs, however many near copies a document has.

A ball of radius 2 over 64 bits has 2081 values, and most documents have no partner at all.
Fingerprints are therefore narrowed first, by balls again: cut the bits into three blocks. Of
at most four differing bits, some two blocks hold at most two, so partners also meet halfway in
one of the three projections onto two blocks, whose balls of radius 1 have 44 values each. Only
fingerprints that meet another there emit their full ball. For other distances the same
reckoning gives the radii.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import words
from .components import connected_components
from .frames import settle, unused

BITS = 64
BLOCKS = [(0, 21), (21, 42), (42, 64)]

#: What separates words becomes one blank; capital letters A to Z become small.
PLAIN = bytes(0x20 if words.IS_BLANK[b] else int(words.LOWER[b]) for b in range(256))

SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of one text, 0 without a word.

    Shingles are ``shingle`` consecutive words joined by a blank, repeats included; a shorter
    text is one shingle. Each is hashed with XXH64, seed 42.
    """
    found = [w for w in (text or "").encode().translate(PLAIN).split(b" ") if w]
    if not found:
        return 0
    count = max(len(found) - shingle + 1, 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for begin in range(0, count, SHINGLES_AT_ONCE):
        end = min(begin + SHINGLES_AT_ONCE, count)
        own = found[begin : end + shingle - 1]
        joined = map(b" ".join, zip(*(own[k:] for k in range(min(shingle, len(own))))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(42)), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 4) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed number) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch["text"]]
            column = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["id"], column], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"id {kind}, fingerprint long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 4,
    distance: int = 4,
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component`` of every row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``distance`` bits; ``component``
    is the smallest id that links lead to, the row's own included. Null and blank texts have
    fingerprint 0 and are linked like any other. Rows with a null id get a component, and count
    for it only when no other id does. ``id_col`` may be of any type with an order.
    """
    prints = settle(fingerprints(docs, id_col, text_col, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    found = connected_components(links(distinct.select("fingerprint"), distance))
    linked = distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("root")
    )
    linked = settle(linked)
    least = linked.groupBy("root").agg(F.min("least_id").alias("component"))
    groups = linked.join(least, "root").select("fingerprint", "component")
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component")


def keep_first(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id.

    Rows that share this id all stay, as do rows with a null id.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, distance)
    first = unused(docs.columns, "first_id")
    stays = F.col("id").isNull() | (F.col("id") == F.col("component"))
    kept = groups.where(stays).select(F.col("id").alias(first)).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept[first]), "left_semi")


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` within ``distance`` bits."""
    if distance % 2:
        raise ValueError("distance must be even, so that partners meet halfway")
    narrow = _projected(prints, distance)
    narrow = narrow.withColumn("others", F.count("*").over(Window.partitionBy("value")))
    near = settle(narrow.where("others > 1").select("fingerprint").distinct())
    met = _flipped(near, F.col("fingerprint"), ball(range(BITS), distance // 2))
    least = F.min("fingerprint").over(Window.partitionBy("value"))
    pairs = met.select(F.col("fingerprint").alias("a"), least.alias("b")).where("a <> b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def ball(positions: Iterable[int], radius: int) -> list[int]:
    """All ways to flip up to ``radius`` of these bits."""
    positions = list(positions)
    return [
        sum(1 << p for p in chosen)
        for size in range(radius + 1)
        for chosen in combinations(positions, size)
    ]


def _projected(prints: DataFrame, distance: int) -> DataFrame:
    """For each projection onto two blocks, the ball within half the distance left there.

    The bits of the third block are free, so they hold the projection's number.
    """
    left = distance - -(-distance // len(BLOCKS))  # the block left out has most differing bits
    values = []
    for number, (low, high) in enumerate(BLOCKS, 1):
        kept = [p for p in range(BITS) if not low <= p < high]
        base = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << p for p in kept))))
        flips = [flip | number << low for flip in ball(kept, -(-left // 2))]
        values.append(_flipped(prints, base, flips))
    return reduce(DataFrame.union, values)


def _flipped(prints: DataFrame, base: Column, flips: list[int]) -> DataFrame:
    """``fingerprint`` and ``value``: ``base`` under each of ``flips``."""
    constants = F.split(F.lit(",".join(str(_signed(x)) for x in flips)), ",").cast("array<long>")
    rows = prints.select("fingerprint", base.alias("base"), F.explode(constants).alias("flip"))
    return rows.select("fingerprint", F.col("base").bitwiseXOR(F.col("flip")).alias("value"))


def _signed(value: int) -> int:
    """The same 64 bits as a signed number."""
    return value - (1 << BITS) if value >> (BITS - 1) else value
