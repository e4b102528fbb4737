"""Keys and dependencies between columns that a table already follows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType

#: One row in so many may break a rule.
TOLERANCE = 50
#: Groups are dealt to so many slices; rules are tried on the first, then up to each of these bounds.
SLICES, BOUNDS = 8, (0, 1, 4, 8)
#: Copies of rows that one exact count may shuffle, unless a single rule needs more.
COPIES = 4_000_000
#: Rows that a worker compares at once.
CHUNK = 1 << 18
#: A column with fewer values has groups too large to bring together.
FEW_VALUES = 1000
#: In place of a dependent column: the determinant is a key.
KEY = "*"
SCHEMA = "determinant string, dependent string, row_cnt bigint, exception_cnt bigint"

Rule = tuple[tuple[str, ...], str]


def discovered_rules(table: DataFrame) -> DataFrame:
    """``determinant, dependent, row_cnt, exception_cnt`` for what one or two columns settle.

    A rule says that columns are a key (``dependent`` is ``*``) or that rows equal in them are equal in
    another column; without a determinant, that nearly all rows have one value. ``exception_cnt`` rows
    have to go for it to hold, at most one in ``TOLERANCE``. NULL equals NULL. Rules that follow from a
    key or from fewer columns are left out; a table without rows has none.

    Counting a rule exactly shuffles the whole table, so on larger tables most rules are ruled out
    before: the exceptions among some of the rows, or within parts of the table, are never more than
    those of the whole table. Once they are too many, the rule cannot hold.
    """
    names, row_cnt = sorted(table.columns), table.count()
    found: dict[Rule, int] = {}

    def follows(columns: tuple[str, ...], dependent: str) -> bool:
        parts = [part for size in range(len(columns) + 1) for part in combinations(columns, size)]
        return any((part, KEY) in found or (part, dependent) in found for part in parts)

    def within(exceptions: int) -> bool:
        return exceptions * TOLERANCE <= row_cnt

    def possible(rules: list[Rule]) -> list[Rule]:
        """The rules without too many exceptions in parts of the table."""
        least = _least_exceptions(table, rules, row_cnt)
        rules = [rule for rule in rules if within(least[rule])]
        cut = {rule: max(rule[0], key=distinct.get, default=None) for rule in rules}
        least = Counter()
        for bounds in zip(BOUNDS, BOUNDS[1:]):
            for column in names:
                own = [rule for rule in rules if cut[rule] == column and distinct[column] >= FEW_VALUES]
                least.update(_least_exceptions(table, own, row_cnt, column, bounds))
            rules = [rule for rule in rules if within(least[rule])]
        return rules

    def search(*levels: Iterable[Rule]) -> None:
        levels = [[rule for rule in level if rule[1] not in rule[0] and not follows(*rule)] for level in levels]
        left = [rule for level in levels for rule in level]
        if len(left) * row_cnt > COPIES:
            left = possible(left)
        for level in levels:
            rules = [rule for rule in level if rule in left and not follows(*rule)]
            size = max(COPIES // row_cnt, 1)
            for begin in range(0, len(rules), size):
                counts = _exceptions(table, rules[begin : begin + size])
                found.update((rule, count) for rule, count in counts.items() if within(count))

    if row_cnt:
        with _shuffles_removed(table.sparkSession):
            sizes = table.select([F.approx_count_distinct(_hash(table, name)).alias(name) for name in names])
            distinct = sizes.first().asDict()
            one, two = list(combinations(names, 1)), list(combinations(names, 2))
            search(
                [((), name) for name in names],
                [(columns, KEY) for columns in one],
                [(columns, name) for columns in one for name in names],
            )
            search([(columns, KEY) for columns in two], [(columns, name) for columns in two for name in names])
    listed = [(",".join(columns), dependent, row_cnt, count) for (columns, dependent), count in found.items()]
    return table.sparkSession.createDataFrame(listed, SCHEMA)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Each count's shuffle files go when it ends, so that many counts need the disk of one."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def _text(table: DataFrame, name: str) -> Column:
    value = F.col(f"`{name}`")
    if isinstance(table.schema[name].dataType, (ArrayType, MapType, StructType)):
        return F.when(value.isNotNull(), F.to_json(F.struct(value.alias("v"))))
    return value.cast("string")


def _digest(table: DataFrame, name: str) -> Column:
    """Sixteen bytes that stand for a value, all zero for NULL."""
    return F.coalesce(F.unhex(F.md5(_text(table, name))), F.lit(bytes(16)))


def _hash(table: DataFrame, name: str) -> Column:
    """A quicker and shorter stand-in, for what is counted exactly later."""
    as_text = isinstance(table.schema[name].dataType, (ArrayType, MapType, StructType, DoubleType, FloatType))
    return F.xxhash64(_text(table, name) if as_text else F.col(f"`{name}`"))


def _least_exceptions(
    table: DataFrame, rules: list[Rule], row_cnt: int, cut: str | None = None, bounds: tuple[int, int] = (0, 1)
) -> dict[Rule, int]:
    """For each rule, exceptions that it has at least, from some slices of the rows.

    With ``cut``, slices hold whole groups of that column's values, and equal values are brought together.
    """
    if not rules:
        return {}
    names = sorted({name for columns, dependent in rules for name in (*columns, dependent)} - {KEY})
    place = {name: i for i, name in enumerate(names)}
    places = [([place[name] for name in columns], place.get(dependent)) for columns, dependent in rules]
    begin, end = bounds
    dealt = F.monotonically_increasing_id() if cut is None else _hash(table, cut)
    rows = table.where(F.pmod(dealt, F.lit(SLICES)).between(begin, end - 1))
    rows = rows.select([_hash(table, name).alias(f"c{i}") for i, name in enumerate(names)])
    if cut is not None:
        rows = rows.repartition(2 * row_cnt * (end - begin) // (SLICES * CHUNK) + 1, f"c{place[cut]}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(places), dtype=np.int64)
        for chunk in _chunks(batches):
            total += _exceptions_within(chunk, places)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(places)), pa.int32()), pa.array(total)], ["rule", "n"])

    counts = rows.mapInArrow(counted, "rule int, n bigint").groupBy("rule").agg(F.sum("n").alias("n"))
    return {rules[row["rule"]]: row["n"] for row in counts.collect()}


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= CHUNK:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def _exceptions_within(chunk: pa.Table, places: list[tuple[list[int], int | None]]) -> np.ndarray:
    """The exceptions that each rule has among these rows alone."""
    codes = [np.unique(column.to_numpy(), return_inverse=True)[1] for column in chunk.columns]
    groups: dict[tuple[int, ...], tuple[int, np.ndarray, np.ndarray]] = {}
    out = []
    for columns, dependent in places:
        if tuple(columns) not in groups:
            group = np.zeros(len(chunk), dtype=np.int64)
            for column in columns:
                group = group * (codes[column].max() + 1) + codes[column]
            _, group, sizes = np.unique(group, return_inverse=True, return_counts=True)
            shared = np.flatnonzero(sizes[group] > 1)  # a row alone in its group is no exception
            groups[tuple(columns)] = len(sizes), shared, group[shared]
        count, shared, group = groups[tuple(columns)]
        if dependent is None or not len(shared):
            out.append(len(chunk) - count if dependent is None else 0)
            continue
        width = codes[dependent].max() + 1
        pairs = np.sort(group * width + codes[dependent][shared])
        opens = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        owner = pairs[opens] // width
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        kept = np.maximum.reduceat(np.diff(np.append(opens, len(pairs))), first)
        out.append(len(pairs) - kept.sum())
    return np.array(out, dtype=np.int64)


def _exceptions(table: DataFrame, rules: list[Rule]) -> dict[Rule, int]:
    """For each rule, the fewest rows to remove; all are keys, or none is."""
    names = sorted({name for columns, dependent in rules for name in (*columns, dependent)} - {KEY})
    at = {name: i for i, name in enumerate(names)}
    asked = [
        F.struct(
            *[
                F.lit(x).cast("int").alias(field)
                for field, x in zip(
                    ("rule", "first", "second", "dependent"),
                    (i, *[at.get(name) for name in (*columns, None, None)[:2]], at.get(dependent)),
                )
            ]
        )
        for i, (columns, dependent) in enumerate(rules)
    ]
    one, two = (F.coalesce(F.get("cells", F.col(c)), F.lit(b"")) for c in ("first", "second"))
    copies = table.select(F.array(*[_digest(table, name) for name in names]).alias("cells"))
    copies = copies.select("cells", F.inline(F.array(*asked))).select(
        "rule", F.concat(one, two).alias("group"), F.get("cells", F.col("dependent")).alias("value")
    )
    # Of each group a key keeps one row, a dependency those with the most frequent value.
    if rules[0][1] == KEY:
        groups = copies.groupBy("rule", "group").agg(F.count(F.lit(1)).alias("n"), F.lit(1).alias("kept"))
    else:
        values = copies.groupBy("rule", "group", "value").agg(F.count(F.lit(1)).alias("n"))
        groups = values.groupBy("rule", "group").agg(F.sum("n").alias("n"), F.max("n").alias("kept"))
    counts = groups.groupBy("rule").agg(F.sum(F.col("n") - F.col("kept")).alias("exceptions"))
    return {rules[row["rule"]]: row["exceptions"] for row in counts.collect()}
