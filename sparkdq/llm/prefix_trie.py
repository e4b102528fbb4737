"""The trie of conversation beginnings: which turns are shared, by how many, and what that saves.

Conversations are cut into shards of neighbouring ids. A shard indexes its turns vertically: for
each position and turn, a bitmap of the conversations that have it there. From the root down, the
bitmap of a node's members is intersected with those of the next turns, which yields its children.
A node that several shards find has the same key in each, made from the turns before it. Each node
is counted in the first shard that has it, so sums over subtrees add up over shards and need no
pass for each depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import settle

#: A shard ends after so many conversations or turns.
SHARD_CONVERSATIONS, SHARD_TURNS = 1 << 12, 1 << 17
#: Shards that one task may number.
TASK_SHARDS = 1 << 32
#: Odd factors that tell positions apart in the keys of nodes.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)

NODE = "shard long, number int, parent int, size int, high long, low long, depth int, first long, n long, chars long"


class Trie(NamedTuple):
    """``nodes``: one row for each distinct beginning. ``ends``: the ids of conversations that end
    at a node (``high``, ``low``), in order, as one list for each shard that has any."""

    nodes: DataFrame
    ends: DataFrame


def conversation_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> Trie:
    """The trie of ``turns`` (arrays of structs with ``role`` and ``text``), one conversation a row.

    ``nodes`` has ``high`` and ``low`` (the node's key), ``depth``, ``first`` (its smallest member),
    ``parent_first`` (null at the root), ``n`` (members), ``children``, ``leaves`` (nodes without
    children in its subtree, itself included) and ``saved`` (characters of last turns that members
    share, over its subtree). A null role or text counts as empty, null turns as none. Rows with a
    null id are left out; an id that comes again counts again. An empty table gives no rows.
    """
    digests = F.transform(
        F.coalesce(turns_col, F.expr("array()")),
        lambda turn: F.struct(
            F.xxhash64(F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))).alias("high"),
            F.xxhash64(F.coalesce(turn["text"], F.lit("")), F.coalesce(turn["role"], F.lit("")), F.lit(1)).alias("low"),
            F.coalesce(F.length(turn["text"]), F.lit(0)).cast("long").alias("chars"),
        ),
    )
    rows = conversations.select(F.col(id_col).cast("long").alias("id"), digests.alias("turns")).where("id is not null")
    found = settle(
        rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(_shards, f"{NODE}, ends array<long>")
    )

    same = Window.partitionBy("high", "low", "depth")  # one row for each shard that has the node
    counted = found.select(
        "*",
        F.sum("n").over(same).alias("total"),
        F.min("first").over(same).alias("smallest"),
        F.sum(F.size("ends")).over(same).alias("ended"),
        (F.min("shard").over(same) == F.col("shard")).alias("own"),
    ).drop("ends", "first", "n")
    summed = counted.groupBy("shard").applyInArrow(
        _subtree_sums,
        "high long, low long, depth int, first long, parent_first long, n long, children long, leaves long, saved long",
    )
    sums = [F.sum(name).alias(name) for name in ("children", "leaves", "saved")]
    alike = [F.first(name).alias(name) for name in ("first", "parent_first", "n")]
    nodes = summed.groupBy("high", "low", "depth").agg(*alike, *sums)
    return Trie(nodes, found.where(F.size("ends") > 0).select("high", "low", "ends"))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() * TASK_SHARDS
    held: list[pa.RecordBatch] = []
    for batch in batches:
        begin, turns = 0, np.cumsum(batch["turns"].value_lengths().to_numpy())
        while begin < len(batch):
            before = turns[begin - 1] if begin else 0
            end = int(np.searchsorted(turns, before + SHARD_TURNS, side="right"))
            end = min(max(end, begin + 1), begin + SHARD_CONVERSATIONS)
            held.append(batch.slice(begin, end - begin))
            begin = end
            if sum(map(len, held)) >= SHARD_CONVERSATIONS or sum(len(x["turns"].flatten()) for x in held) >= SHARD_TURNS:
                yield _shard_trie(pa.Table.from_batches(held).combine_chunks(), shard)
                held, shard = [], shard + 1
    if held:
        yield _shard_trie(pa.Table.from_batches(held).combine_chunks(), shard)


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _shard_trie(rows: pa.Table, shard: int) -> pa.RecordBatch:
    """All nodes of a shard, each before its subtree, with the conversations that end there."""
    ids, lists = rows["id"].to_numpy(), rows["turns"].combine_chunks()
    turns = lists.flatten()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    member = np.repeat(np.arange(len(ids)), sizes)
    place = np.arange(len(member)) - begins[member]
    digests = np.stack([turns.field(name).to_numpy().view(np.uint64) for name in ("high", "low")])
    keys = _path_keys(digests, begins, sizes, place)

    # The vertical index: a bitmap for each position and turn.
    order = np.lexsort((*digests, place))
    columns = np.stack([place.view(np.uint64), *digests])[:, order]
    opens = np.flatnonzero(np.append(True, (columns[:, 1:] != columns[:, :-1]).any(axis=0))[: len(order)])
    posting = np.empty(len(order), dtype=np.int64)
    posting[order] = np.repeat(np.arange(len(opens)), np.diff(np.append(opens, len(order))))
    bitmaps = [0] * len(opens)
    for own, k in zip(member.tolist(), posting.tolist()):
        bitmaps[k] |= 1 << own
    ending: dict[int, int] = {}
    for own, size in enumerate(sizes.tolist()):
        ending[size] = ending.get(size, 0) | 1 << own

    at, posting = begins.tolist(), posting.tolist()
    nodes: list[tuple[int, int, int, int]] = []  # parent, depth, first member, members
    ends: list[list[int]] = []
    stack = [((1 << len(ids)) - 1, 0, -1)]
    while stack:
        members, depth, parent = stack.pop()
        done = members & ending.get(depth, 0)
        number, rest = len(nodes), members ^ done
        nodes.append((parent, depth, _lowest(members), members.bit_count()))
        ends.append([])
        while done:
            ends[-1].append(_lowest(done))
            done &= done - 1
        while rest:
            child = members & bitmaps[posting[at[_lowest(rest)] + depth]]
            stack.append((child, depth + 1, number))
            rest ^= child

    parent, depth, first, count = np.array(nodes, dtype=np.int64).T
    size = [1] * len(nodes)
    for number in range(len(nodes) - 1, 0, -1):
        size[nodes[number][0]] += size[number]
    last = np.where(depth > 0, begins[first] + depth - 1, -1)  # a node's last turn; the root has none
    chars = np.append(turns.field("chars").to_numpy(), 0)
    high, low = np.append(keys, np.zeros((2, 1), np.uint64), axis=1).view(np.int64)
    ended = np.array([own for group in ends for own in group], dtype=np.int64)
    bounds = np.append(0, np.cumsum([len(group) for group in ends])).astype(np.int32)
    columns = {
        "shard": pa.repeat(shard, len(nodes)),
        "number": np.arange(len(nodes), dtype=np.int32),
        "parent": parent.astype(np.int32),
        "size": np.array(size, dtype=np.int32),
        "high": high[last],
        "low": low[last],
        "depth": depth.astype(np.int32),
        "first": ids[first],
        "n": count,
        "chars": chars[last],
        "ends": pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids[ended])),
    }
    return pa.RecordBatch.from_pydict({name: pa.array(column) for name, column in columns.items()})


def _path_keys(digests: np.ndarray, begins: np.ndarray, sizes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For every turn, two sums that depend on it and all turns before it in its conversation."""
    keys = np.empty_like(digests)
    for own, factor, key in zip(digests, FACTORS, keys):
        powers = np.full(int(sizes.max(initial=0)) + 1, factor, dtype=np.uint64)
        np.cumprod(powers, out=powers)
        sums = np.append(np.uint64(0), np.cumsum(own * powers[place], dtype=np.uint64))
        key[:] = sums[1:] - np.repeat(sums[begins], sizes)
    return keys


def _subtree_sums(rows: pa.Table) -> pa.Table:
    """What a shard adds to the sums of its nodes; a subtree is the ``size`` rows from its top on."""
    rows = rows.sort_by("number")
    own, total, ended, parent, size, chars = (
        rows[name].to_numpy() for name in ("own", "total", "ended", "parent", "size", "chars")
    )
    end = np.arange(len(own)) + size

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[end] - sums[:-1]

    children = np.zeros(len(own), dtype=np.int64)
    np.add.at(children, parent[1:], own[1:].astype(np.int64))
    smallest = rows["smallest"].to_numpy()
    columns = {name: rows[name] for name in ("high", "low", "depth")} | {
        "first": smallest,
        "parent_first": pa.array(smallest[parent], mask=parent < 0),
        "n": total,
        "children": children,
        "leaves": below((own & (total == ended)).astype(np.int64)),
        "saved": below(np.where(own, (total - 1) * chars, 0)),
    }
    return pa.table(columns)


def end_digests(ends: DataFrame) -> DataFrame:
    """``high``, ``low`` and the SHA-256 of all ids that end there, in order, joined by commas.

    The lists of a node are read one after another, so no task holds all its ids.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for high, low, ids in zip(*(batch[name].to_pylist() for name in ("high", "low", "ends"))):
                if (high, low) != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (high, low), sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids)).encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, state.hexdigest())])

    order = ["high", "low", F.element_at("ends", 1), F.element_at("ends", -1)]
    rows = ends.repartition("high", "low").sortWithinPartitions(*order)
    return rows.mapInArrow(digest, "high long, low long, digest string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    high, low, digest = zip(*rows) if rows else ((), (), ())
    columns = {"high": pa.array(high, pa.int64()), "low": pa.array(low, pa.int64()), "digest": pa.array(digest, pa.string())}
    return pa.RecordBatch.from_pydict(columns)
