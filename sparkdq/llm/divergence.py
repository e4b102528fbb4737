"""How the vocabulary of each source differs from the other sources of its language.

Terms are counted in Arrow inside the tasks that read the texts, so only counts are shuffled. A
term's share in a source is smoothed and held as a whole number of billionths, so results are exact
whatever the order of the work. Terms are dealt to shards; each shard lays its counts out as one
matrix, a row for each term and a column for each source, and gives its part of every divergence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import words
from .frames import settle

#: What stands between terms: every ASCII character that is no letter.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Added to every count, so that a term is never impossible.
SMOOTHING = 5
#: Counts that a task holds before it passes them on, and terms of a shard.
HELD, SHARD_TERMS = 1 << 19, 1 << 12
#: Numbers in a matrix at once.
CELLS = 1 << 21


def source_divergences(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least: int = 30,
    top: int = 50,
) -> DataFrame:
    """Per language and source: its distance to each other source, and the terms it overuses most.

    A term is a run of letters or characters beyond ASCII, with A-Z in lower case. Only terms in at
    least ``least`` documents of the language count. ``part`` is ``pair`` (``item``: another
    source, ``value``: the summed difference of all shares) or ``term`` (``item``: a term that is
    more frequent than in the whole language, ``value``: by how much, only the ``top`` ones).
    ``rank`` starts at 1 with the largest value; ties are in order of ``item``. Values are in
    billionths. A null text, language or source counts as empty, and repeated rows each count. A
    source whose texts have no term is still compared. An empty table gives no rows.
    """
    named = {"text": text_col, "lang": lang_col, "source": source_col}
    texts = docs.select(*[F.coalesce(F.col(own), F.lit("")).alias(name) for name, own in named.items()])
    counts = texts.mapInArrow(_term_counts, "lang string, source string, term string, n long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # One row for each term, with its counts by source. The empty term stands for "source occurs".
    terms = settle(
        counts.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where((F.col("docs") >= least) | (F.col("term") == ""))
        .drop("docs")
    )
    kept = F.col("term") != ""
    totals = terms.select("lang", "term", F.inline("counts")).groupBy("lang", "source")
    totals = totals.agg(F.sum("n").alias("total"))
    size = F.count_if(kept)
    sizes = terms.groupBy("lang").agg(size.alias("size"), F.floor(size / SHARD_TERMS).cast("int").alias("last"))
    profiles = (
        totals.groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))
        .join(sizes, "lang")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), "last")))
        .select(F.col("lang").alias("of"), "sources", "size", "shard")
    )
    dealt = terms.where(kept).join(sizes, "lang")
    dealt = dealt.select("lang", "term", "counts", F.pmod(F.xxhash64("term"), F.col("last") + 1).cast("int").alias("shard"))

    def diverge(own: pa.Table, profile: pa.Table) -> pa.Table:
        return _shard_divergences(own, profile, top)

    found = (
        dealt.groupBy("lang", "shard")
        .cogroup(profiles.groupBy("of", "shard"))
        .applyInArrow(diverge, "lang string, source string, part string, item string, value long")
    )
    whole = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = whole.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts: occurrences and documents of each term by language and source."""
    held = None
    for batch in batches:
        for begin, end in words.runs(batch["text"]):
            new = _run_counts(batch.slice(begin, end - begin))
            held = new if held is None else _summed(pa.concat_tables([held, new]))
            if len(held) > HELD:
                yield from held.to_batches()
                held = None
    if held is not None:
        yield from held.to_batches()


def _run_counts(rows: pa.RecordBatch) -> pa.Table:
    split = pc.split_pattern_regex(pc.ascii_lower(rows["text"]), pattern=BETWEEN)
    term = pc.list_flatten(split).dictionary_encode()
    found = pa.table({"row": pc.list_parent_indices(split), "term": term.indices, "n": pa.repeat(1, len(term))})
    found = found.group_by(["row", "term"], use_threads=False).aggregate([("n", "sum")])
    found = pa.table(
        {
            "lang": rows["lang"].take(found["row"]),
            "source": rows["source"].take(found["row"]),
            "term": term.dictionary.take(found["term"]),
            "n": found["n_sum"],
            "docs": pa.repeat(1, len(found)),
        }
    )
    found = found.filter(pc.not_equal(found["term"], ""))
    nothing = pa.repeat(0, len(rows))
    occurs = {"lang": rows["lang"], "source": rows["source"], "term": pa.repeat("", len(rows))}
    return _summed(pa.concat_tables([found, pa.table(occurs | {"n": nothing, "docs": nothing})]))


def _summed(counts: pa.Table) -> pa.Table:
    keys = ["lang", "source", "term"]
    summed = counts.group_by(keys, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return summed.select([*keys, "n_sum", "docs_sum"]).rename_columns([*keys, "n", "docs"])


def shares(counts: np.ndarray, totals: np.ndarray | int, size: int) -> np.ndarray:
    """Smoothed shares in billionths, rounded down, plus 1. In steps of a thousand nothing overflows."""
    part, whole = counts + SMOOTHING, totals + SMOOTHING * size
    share = np.zeros_like(part)
    for _ in range(3):
        step, part = np.divmod(part * 1000, whole)
        share = share * 1000 + step
    return share + 1


def _shard_divergences(terms: pa.Table, profile: pa.Table, top: int) -> pa.Table:
    sources = profile["sources"].combine_chunks().flatten()
    names, totals = sources.field("source"), sources.field("total").to_numpy()
    size, width = profile["size"][0].as_py(), len(names)
    distance = np.zeros((width, width), dtype=np.int64)
    parts = []
    if len(terms):
        terms = terms.select(["term", "counts"]).sort_by("term")
    step = max(CELLS // width, 1)
    for begin in range(0, len(terms), step):
        own = terms.slice(begin, step).combine_chunks()
        lists = own["counts"].combine_chunks()
        cells = lists.flatten()
        count = np.zeros((len(own), width), dtype=np.int64)
        column = pc.index_in(cells.field("source"), value_set=names).to_numpy()
        count[pc.list_parent_indices(lists).to_numpy(), column] = cells.field("n").to_numpy()
        share = shares(count, totals, size)
        above = share - shares(count.sum(axis=1), int(totals.sum()), size)[:, None]
        for k in range(width):
            distance[k] += np.abs(share - share[:, k : k + 1]).sum(axis=0)
            over = np.flatnonzero((count[:, k] > 0) & (above[:, k] > 0))
            over = over[np.argsort(-above[over, k], kind="stable")[:top]]  # terms are in order already
            parts.append((k, "term", own["term"].take(pa.array(over)).combine_chunks(), above[over, k]))
    for k in range(width):
        others = np.flatnonzero(np.arange(width) != k)
        parts.append((k, "pair", names.take(pa.array(others)), distance[k, others]))
    sizes = [len(items) for _, _, items, _ in parts]
    return pa.table(
        {
            "lang": pa.repeat(profile["of"][0], sum(sizes)),
            "source": names.take(pa.array(np.repeat([k for k, *_ in parts], sizes))),
            "part": pa.array(np.repeat([part for _, part, *_ in parts], sizes), pa.string()),
            "item": pa.concat_arrays([items for _, _, items, _ in parts]),
            "value": np.concatenate([value for *_, value in parts]),
        }
    )
