"""Exact search for the vectors with the largest inner product with each query.

Queries and candidates are dealt into blocks. Each block of queries meets each block of
candidates in one matrix product, of which only every query's best ``k`` leave the task. These
lists then merge in a tree, a few at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in a block of queries and of candidates, and lists that merge at once.
QUERIES, CANDIDATES, FAN_IN = 1 << 12, 1 << 14, 16
#: Queries of a block that are multiplied at once, to bound the product's size.
ROWS = 64


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's best candidates.

    Both tables have ``id`` (long) and ``vector`` (array of long). The score is the exact inner
    product, which must fit a long; ties go to the smaller id. A candidate with the query's own
    id does not count, nor does one with another number of components. Vectors that are null or
    hold a null take no part. With fewer than ``k`` candidates all are returned.
    """
    queries, candidates = _whole(queries, "query"), _whole(candidates, "candidate")
    tiles = queries.count() // QUERIES + 1
    shards = candidates.count() // CANDIDATES + 16
    number = lambda count: F.sequence(F.lit(0), F.lit(count - 1))
    queries = queries.withColumn("tile", F.pmod(F.xxhash64("query_id"), F.lit(tiles)).cast("int"))
    queries = queries.withColumn("shard", F.explode(number(shards)))
    candidates = candidates.withColumn("shard", F.pmod(F.xxhash64("candidate_id"), F.lit(shards)).cast("int"))
    candidates = candidates.withColumn("tile", F.explode(number(tiles)))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        return _best(left, right, k)

    keys = ["tile", "shard", "width"]
    lists = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        best, "query_id long, shard int, best array<struct<below: long, id: long>>"
    )
    while shards > 1:
        shards = -(-shards // FAN_IN)
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        lists = lists.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).cast("int").alias("shard"))
        lists = lists.agg(merged.alias("best"))
    found = lists.select("query_id", F.posexplode("best").alias("place", "found"))
    return found.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("found.id").alias("id"),
        (-F.col("found.below")).alias("score"),
    )


def _whole(table: DataFrame, name: str) -> DataFrame:
    """Rows that take part. New column names keep two uses of one table apart."""
    complete = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)
    return table.where(complete).select(
        F.col("id").alias(f"{name}_id"), F.col("vector").alias(f"{name}_vector"), F.size("vector").alias("width")
    )


def _matrix(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order, and their vectors as rows."""
    ids = table[f"{name}_id"].to_numpy()
    flat = table[f"{name}_vector"].combine_chunks().flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], flat.reshape(len(ids), -1)[order]


def _best(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    found, bounds, owners = [], [0], []
    shard = 0
    if len(queries) and len(candidates):
        shard = candidates["shard"][0].as_py()
        query_ids, left = _matrix(queries, "query")
        ids, right = _matrix(candidates, "candidate")
        largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0))
        # Products of whole numbers are exact in floating point, and far faster, below 2**53.
        kind = np.float64 if largest * max(left.shape[1], 1) < 2**53 else np.int64
        left, right = left.astype(kind), right.astype(kind).T
        for begin in range(0, len(left), ROWS):
            for query, scores in zip(query_ids[begin:], left[begin : begin + ROWS] @ right):
                chosen = _select(scores, np.searchsorted(ids, query), np.searchsorted(ids, query, "right"), k)
                found.append(np.stack([-scores[chosen].astype(np.int64), ids[chosen]]))
                bounds.append(bounds[-1] + len(chosen))
                owners.append(query)
    below, ids = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    pairs = pa.StructArray.from_arrays([pa.array(below), pa.array(ids)], names=["below", "id"])
    return pa.table(
        {
            "query_id": pa.array(owners, pa.int64()),
            "shard": pa.array([shard] * len(owners), pa.int32()),
            "best": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pairs),
        }
    )


def _select(scores: np.ndarray, own: int, after_own: int, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores outside the query's own, the first ones of ties."""
    others = np.concatenate([np.arange(own), np.arange(after_own, len(scores))])
    scores = scores[others]
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        equal = np.flatnonzero(scores == least)[: k - len(above)]
        others = others[np.sort(np.concatenate([above, equal]))]
    return others
