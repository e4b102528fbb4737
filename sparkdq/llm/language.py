"""Languages of texts, also of texts that mix several.

The scripts in a text narrow the languages it may be in. Each of its words then has a score in
each of these: the log-likelihood of its letters, three at a time, hashed into a fixed number of
buckets. Where a text changes its language is found by the Viterbi algorithm: the labels of the words
that score highest in sum, less a penalty for each change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Languages to learn, the most frequent ones, and rows that each may give however many there are.
LANGUAGES, LEAST = 500, 20
#: Languages that a run of full size is scored in; with more of them, runs are smaller.
AT_ONCE = 16
#: What a change of language must gain, as a logarithm.
SWITCH = 12.0
#: What a script that a language doesn't use costs a word.
FOREIGN = 30.0
#: First bytes of characters in UTF-8 where another script begins: Latin, Greek, Cyrillic,
#: Armenian and Hebrew, Arabic and its neighbours, South Asian, other three-byte scripts,
#: Chinese and Japanese, Korean, and what needs four bytes.
SCRIPTS = np.array([0x00, 0xCD, 0xD0, 0xD4, 0xD8, 0xE0, 0xE1, 0xE3, 0xEA, 0xF0])
IS_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


class LanguageModel:
    """Scores learnt from labelled texts; equal for every run on the same texts."""

    def __init__(self, texts: list[str | None], languages: list[str]):
        self.languages = sorted(set(languages))
        counts = np.full((max(len(self.languages), 1), BUCKETS), 0.05)
        scripts = np.zeros((len(counts), len(SCRIPTS)))
        for number, language in enumerate(self.languages):
            own = pa.array([t for t, k in zip(texts, languages) if k == language], pa.string())
            for begin, end in words.runs(own):
                found = words.find_words(own[begin:end])
                counts[number] += np.bincount(_trigrams(found.data), minlength=BUCKETS)
                scripts[number] += np.bincount(_scripts(found), minlength=len(SCRIPTS))
        self.scores = np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)
        share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
        self.uses = share >= 0.01
        self.foreign = np.where(self.uses.any(axis=0) & ~self.uses, FOREIGN, 0).T.astype(np.float32)

    def candidates(self, found: words.Words) -> list[tuple[np.ndarray, np.ndarray]]:
        """Groups of texts, and for each group the languages written in a script of its texts.

        Texts in none of the known scripts may be in any language.
        """
        present = np.zeros((len(found.first) - 1, len(SCRIPTS)), dtype=bool)
        present[words.text_of(found.first), _scripts(found)] = True
        known = (present.astype(np.int64) @ self.uses.T) > 0
        known[~known.any(axis=1)] = True
        sets, group = np.unique(known, axis=0, return_inverse=True)
        return [(np.flatnonzero(group.ravel() == k), np.flatnonzero(own)) for k, own in enumerate(sets)]

    def narrowed(self, languages: np.ndarray) -> LanguageModel:
        """This model for some of its languages only."""
        if len(languages) == self.scores.shape[1]:
            return self
        model = object.__new__(LanguageModel)
        model.languages = [self.languages[k] for k in languages]
        model.scores, model.foreign = self.scores[:, languages], self.foreign[:, languages]
        model.uses = self.uses[languages]
        return model

    def word_scores(self, found: words.Words) -> np.ndarray:
        """One row for each word, one column for each language."""
        trigrams = _trigrams(found.data)
        scores = np.empty((len(found.starts), self.scores.shape[1]), dtype=np.float32)
        total = np.zeros(len(trigrams) + 1)
        after = np.minimum(found.ends + 1, len(trigrams))
        for column, own in enumerate(np.ascontiguousarray(self.scores.T)):
            np.cumsum(own[trigrams], out=total[1:])
            scores[:, column] = total[after] - total[found.starts]
        return scores - self.foreign[_scripts(found)]

    def main_languages(self, found: words.Words) -> np.ndarray:
        """The likeliest single language of every text, as its place in ``languages``."""
        scores = self.word_scores(found)
        total = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0, dtype=np.float64)])
        return np.diff(total[found.first], axis=0).argmax(axis=1)

    def label(self, found: words.Words) -> np.ndarray:
        """The language of every word, as its place in ``languages``.

        All texts advance together, word by word, the longest first, so each step is one
        operation on arrays however many texts there are.
        """
        scores = self.word_scores(found)
        sizes = np.diff(found.first)
        order = np.argsort(-sizes, kind="stable")
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        begins = found.first[:-1][order]
        total = np.zeros((len(order), scores.shape[1]), dtype=np.float32)
        kind = np.min_scalar_type(scores.shape[1])
        came = np.empty(scores.shape, dtype=kind)  # the label before, for each label
        stay = np.arange(scores.shape[1], dtype=kind)
        for step, count in enumerate(active):
            own = total[:count]
            best = own.argmax(axis=1).astype(kind)
            change = own.max(axis=1, keepdims=True)  # totals are kept relative to the best
            own -= change
            switched = own < -SWITCH
            at = begins[:count] + step
            came[at] = np.where(switched, best[:, None], stay)
            np.maximum(own, -SWITCH, out=own)
            own += scores[at]
        labels = np.empty(len(scores), dtype=kind)
        current = total.argmax(axis=1)
        for step in range(len(active) - 1, -1, -1):
            at = begins[: active[step]] + step
            labels[at] = current[: active[step]]
            current[: active[step]] = came[at, labels[at]]
        return labels


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of every byte with the two before it; capital letters count as small."""
    low = words.LOWER[data].astype(np.uint32)
    low[words.IS_BLANK[data]] = 0x20
    codes = low.copy()
    codes[1:] += low[:-1] << 8
    codes[2:] += low[:-2] << 16
    return (codes * np.uint32(2654435761)) >> np.uint32(16)


def _scripts(found: words.Words) -> np.ndarray:
    """The script of every word, by its last character outside ASCII, or Latin without one."""
    lead = np.flatnonzero(found.data >= 0xC0)
    at = np.searchsorted(lead, found.ends) - 1
    inside = (at >= 0) & (np.append(lead, 0)[at] >= found.starts)
    script = np.zeros(len(found.starts), dtype=np.int64)
    script[inside] = np.searchsorted(SCRIPTS, found.data[lead[at[inside]]], side="right") - 1
    return script


def learn_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most: int = 6000
) -> LanguageModel:
    """A model from about ``most`` rows that have a language, shared evenly among the languages.

    A language with fewer rows gives all of them, and however many languages there are, each may
    give ``LEAST`` rows. Only the ``LANGUAGES`` most frequent ones are learnt, so a column full of
    stray values costs no more. Rows with a null id are left out.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("id").isNotNull() & F.col("lang").isNotNull())
    sizes = rows.groupBy(F.col("lang").alias("own")).agg(F.count("*").alias("size"))
    sizes = sizes.orderBy(F.desc("size"), "own").limit(LANGUAGES)
    each = max(most // max(sizes.count(), 1), LEAST)
    # Hashes are spread evenly, so this share of them takes about as many rows, the same ones each time.
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    rows = rows.join(F.broadcast(sizes), F.col("lang") == F.col("own")).where(draw * F.col("size") < each)
    sample = rows.select("text", "lang").toArrow()
    return LanguageModel(sample["text"].to_pylist(), sample["lang"].to_pylist())


SPANS = "array<struct<start: int, end: int, language: string>>"


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id column, ``language``, ``score`` and ``spans`` of every text.

    ``spans`` are runs of words of one language (word positions, the end not included).
    ``language`` is that of most words and ``score`` its share. A text that is null or has no
    letter is ``und`` with score 0 and no spans, as is every text if the model knows no language.
    """

    size = run_size(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.runs(batch["text"], size):
                rows = batch.slice(begin, end - begin)
                for texts, languages in model.candidates(words.find_words(rows["text"])):
                    yield _identified(rows.take(pa.array(texts)), model.narrowed(languages))

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, language string, score double, spans {SPANS}"
    return rows.mapInArrow(identify, schema).withColumnRenamed("id", id_col)


def run_size(model: LanguageModel) -> int:
    """Bytes of text to score at once: the more languages there are, the fewer."""
    return words.RUN_BYTES * AT_ONCE // max(len(model.languages), AT_ONCE)


def text_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """The language of each text, as :func:`identify_languages` finds it, without spans."""
    groups = model.candidates(words.find_words(texts))
    parts = [_labelled(texts.take(pa.array(own)), model.narrowed(languages))[2] for own, languages in groups]
    places = np.concatenate([own for own, _ in groups]) if groups else np.zeros(0, dtype=np.int64)
    return pa.concat_arrays(parts or [pa.array([], pa.string())]).take(pa.array(np.argsort(places)))


def has_letter(texts: pa.Array) -> pa.Array:
    """Whether each text has a letter of any script; false for null."""
    data, offsets = words.text_bytes(texts)
    known = np.diff(np.append(0, np.cumsum(IS_ASCII_LETTER[data]))[offsets]) > 0
    for k in np.flatnonzero(~known):
        known[k] = any(map(str.isalpha, texts[int(k)].as_py() or ""))
    return pa.array(known)


def _labelled(texts: pa.Array, model: LanguageModel):
    """The words, the label of each, and the language of every text with the share of its words."""
    found = words.find_words(texts)
    known = has_letter(texts).to_numpy(zero_copy_only=False) & bool(model.languages)
    labels = model.label(found)
    width = max(len(model.languages), 1)
    row = words.text_of(found.first)
    counts = np.bincount(row * width + labels, minlength=len(texts) * width).reshape(-1, width)
    best = counts.argmax(axis=1)
    score = counts[np.arange(len(texts)), best] / np.maximum(np.diff(found.first), 1)
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    return found, labels, pa.array(names[np.where(known, best, -1)], pa.string()), np.where(known, score, 0.0)


def _identified(rows: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    found, labels, language, score = _labelled(rows["text"], model)
    row, names = words.text_of(found.first), np.array([*model.languages, UNKNOWN], dtype=object)
    known = pc.not_equal(language, UNKNOWN).to_numpy(zero_copy_only=False)
    opens = np.ones(len(row), dtype=bool)
    opens[1:] = (labels[1:] != labels[:-1]) | (row[1:] != row[:-1])
    opens = np.flatnonzero(opens)
    closes = np.append(opens[1:], len(row))
    keep = known[row[opens]]
    opens, closes = opens[keep], closes[keep]
    first = found.first[row[opens]]
    spans = pa.StructArray.from_arrays(
        [
            pa.array((opens - first).astype(np.int32)),
            pa.array((closes - first).astype(np.int32)),
            pa.array(names[labels[opens]], pa.string()),
        ],
        names=["start", "end", "language"],
    )
    bounds = np.searchsorted(opens, found.first).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            rows["id"],
            language,
            pa.array(score),
            pa.ListArray.from_arrays(pa.array(bounds), spans),
        ],
        names=["id", "language", "score", "spans"],
    )
