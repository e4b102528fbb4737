"""Toxicity of texts by a small convolutional network over hashed words.

A word's embedding is the sum of one for the whole word and one for its first letters, which
words of one stem share. Filters over one, two and three neighbouring words look for telling
phrases, the strongest response of each filter in a text is kept (max pooling), and a logistic
layer weighs them. For each language, the threshold that separates the labels best in texts set aside
from training becomes the score 0.5; the language is itself predicted from the text.

Training uses every labelled text. A few of them give a first model. Where there are more, each task
then trains a copy of it on its own texts, and the mean of all changes makes the next model.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words
from .frames import bounded_sample, stored
from .language import LanguageModel, run_size

BUCKETS = 1 << 16
STEM_BYTES = 5
SIZE = 12
FILTERS = {1: 12, 2: 6, 3: 6}  # filters of each width
EPOCHS, BATCH, RATE = 8, 64, 0.05
#: Texts set aside to find thresholds, and how many of each label a language needs for its own.
HELD_BACK, ENOUGH = 4, 10
#: Passes over all labelled texts, and embeddings whose changes travel in one block.
PASSES, BLOCK = 2, 1 << 10
#: Steps of one logit for which labels are counted, and the largest logit.
STEPS, LARGEST = 64, 30


def _buckets(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Two places in the embedding table for every word, and one more pair that ends the texts."""
    whole = words.hash_spans(found.data, found.starts, found.ends, lower=True)
    stems = np.minimum(found.starts + STEM_BYTES, found.ends)
    stem = words.hash_spans(found.data, found.starts, stems, lower=True)
    return (whole % BUCKETS).astype(np.int64), (stem % BUCKETS).astype(np.int64) + BUCKETS


class TextClassifier:
    """Learns from texts with labels 0 and 1 and scores others between 0 and 1."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, languages: LanguageModel, seed: int = 5):
        self.languages = languages
        draw = np.random.default_rng(seed)
        self.embedding = draw.normal(0, 0.1, (2 * BUCKETS, SIZE)).astype(np.float32)
        self.kernels = {
            width: draw.normal(0, 0.3, (width, SIZE, count)).astype(np.float32)
            for width, count in FILTERS.items()
        }
        self.weights = np.full(sum(FILTERS.values()), 0.1, dtype=np.float32)
        self.bias = np.full(1, -1.0, dtype=np.float32)
        self.thresholds = np.zeros(len(languages.languages) + 1)
        self.tables = None
        self.squares = [np.full_like(x, 1e-6) for x in self._parameters()[:-1]] + [np.full(1, 1e-6)]
        if len(np.unique(labels)) < 2:  # nothing to tell apart
            self.weights[:] = 0
            self.bias[:] = 4.0 if labels.any() else -4.0
            return
        held = np.arange(len(texts)) % HELD_BACK == 0
        self._train(texts.filter(pa.array(~held)), labels[~held], draw, labels[~held].mean())
        self._calibrate(texts.filter(pa.array(held)), labels[held])

    def _parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.kernels.values(), self.weights, self.bias]

    def _train(
        self, texts: pa.Array, labels: np.ndarray, draw: np.random.Generator, share: float, epochs: int = EPOCHS
    ) -> None:
        """Descend on these texts; ``share`` of all texts have label 1."""
        found = words.find_words(texts)
        both = np.stack(_buckets(found))
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        squares = self.squares

        def step(values: np.ndarray, change: np.ndarray, sums: np.ndarray, at=slice(None)) -> None:
            sums[at] += change**2
            values[at] -= RATE * change / np.sqrt(sums[at])

        for _ in range(epochs):
            order = draw.permutation(len(labels))
            for begin in range(0, len(order), BATCH):
                rows = order[begin : begin + BATCH]
                place = np.concatenate([np.arange(found.first[r], found.first[r + 1]) for r in rows])
                first = np.append(0, np.cumsum(np.diff(found.first)[rows]))
                own = both[:, place]
                vectors = self.embedding[own[0]] + self.embedding[own[1]]
                pooled, where = _pool(_responses(vectors, self.kernels, first), first)
                logit = pooled @ self.weights + self.bias
                error = (1 / (1 + np.exp(-logit)) - labels[rows]) * weight[rows] / len(rows)
                back = error[:, None] * self.weights * (pooled > 0)
                vector_change = np.zeros_like(vectors)
                at = 0
                for k, (width, kernel) in enumerate(self.kernels.items()):
                    change = np.zeros_like(kernel)
                    for f in range(kernel.shape[2]):
                        live = np.flatnonzero(back[:, at + f])
                        spot = where[live, at + f]
                        for offset in range(width):
                            change[offset, :, f] = back[live, at + f] @ vectors[spot + offset]
                            np.add.at(
                                vector_change, spot + offset, np.outer(back[live, at + f], kernel[offset, :, f])
                            )
                    at += kernel.shape[2]
                    step(kernel, change, squares[k + 1])
                step(self.weights, error @ pooled, squares[-2])
                squares[-1] += error.sum() ** 2
                self.bias -= (RATE * error.sum() / np.sqrt(squares[-1])).astype(np.float32)
                touched = np.flatnonzero(vector_change.any(axis=1))
                for side in own[:, touched]:
                    bucket, group = np.unique(side, return_inverse=True)
                    change = np.zeros((len(bucket), SIZE), dtype=np.float32)
                    np.add.at(change, group, vector_change[touched])
                    step(self.embedding, change, squares[0], bucket)

    def _calibrate(self, texts: pa.Array, labels: np.ndarray) -> None:
        """For each language and for all together, the logit between the labels."""
        parts = [words.find_words(texts[a:b]) for a, b in words.runs(texts, words.RUN_BYTES // 4)]
        logits = np.concatenate([self.logits(found) for found in parts])
        language = np.concatenate([self.languages.main_languages(found) for found in parts])
        self.set_thresholds(language, logits, labels, 1 - labels)

    def set_thresholds(self, language: np.ndarray, logits: np.ndarray, ones: np.ndarray, zeros: np.ndarray) -> None:
        """Thresholds from how many texts of a language and a logit have label 1 and label 0."""
        overall = _threshold(logits, ones, zeros)
        for k in range(len(self.thresholds)):
            own = language == k
            enough = min(ones[own].sum(), zeros[own].sum()) >= ENOUGH
            self.thresholds[k] = _threshold(logits[own], ones[own], zeros[own]) if enough else overall
        self.tables = None  # quick to make again, and large to send

    def logits(self, found: words.Words) -> np.ndarray:
        """Scores before calibration; a text without words has what the bias says."""
        if self.tables is None:
            # A filter's response is a sum over its words, so each word's part is known beforehand.
            self.tables = {
                (width, offset): self.embedding @ kernel[offset]
                for width, kernel in self.kernels.items()
                for offset in range(width)
            }
        first, second = _buckets(found)
        out = np.full(len(found.first) - 1, self.bias[0], dtype=np.float64)
        at = 0
        for width, kernel in self.kernels.items():
            parts = [
                self.tables[width, k][first] + self.tables[width, k][second] for k in range(width)
            ]
            pooled, _ = _pool([_slide(parts, found.first)], found.first, places=False)
            out += pooled @ self.weights[at : at + kernel.shape[2]]
            at += kernel.shape[2]
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        found = words.find_words(column)
        logits = self.logits(found) - self.thresholds[self.languages.main_languages(found)]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _threshold(logits: np.ndarray, ones: np.ndarray, zeros: np.ndarray) -> float:
    """The middle of the gap with the fewest errors, of the widest such gap."""
    order = np.argsort(logits, kind="stable")
    logits, ones, zeros = logits[order], ones[order], zeros[order]
    wrong = np.append(0, np.cumsum(ones)) + np.append(np.cumsum(zeros[::-1])[::-1], 0)
    edges = np.concatenate([[logits[0] - 2], logits, [logits[-1] + 2]])
    width = np.where(wrong == wrong.min(), np.diff(edges), -1)
    best = int(width.argmax())
    return float(edges[best] + edges[best + 1]) / 2


def _responses(vectors: np.ndarray, kernels: dict, first: np.ndarray) -> list[np.ndarray]:
    return [
        _slide([vectors @ kernel[k] for k in range(width)], first) for width, kernel in kernels.items()
    ]


def _slide(parts: list[np.ndarray], first: np.ndarray) -> np.ndarray:
    """Responses at every word; where the filter would leave the text there is none."""
    out, size = parts[0].copy(), len(parts[0])
    for k, part in enumerate(parts[1:], 1):
        out[: size - k] += part[k:]
        ends = first[1:]
        for back in range(1, k + 1):
            at = ends - back
            out[at[at >= first[:-1]]] = 0
    return out


def _pool(responses: list[np.ndarray], first: np.ndarray, places: bool = True):
    """Every filter's strongest response in each text, at least 0, and at which word it is."""
    size = len(first) - 1
    filled = np.flatnonzero(np.diff(first))
    width = sum(r.shape[1] for r in responses)
    pooled, where = np.zeros((size, width), dtype=np.float32), np.zeros((size, width), dtype=np.int64)
    at = 0
    for own in responses:
        end = at + own.shape[1]
        if len(filled):
            pooled[filled, at:end] = np.maximum.reduceat(own, first[filled], axis=0)
        if places:
            for row in filled:
                where[row, at:end] = own[first[row] : first[row + 1]].argmax(axis=0) + first[row]
        at = end
    return np.maximum(pooled, 0), where


def learn_toxicity(
    labelled: DataFrame,
    languages: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most: int = 2000,
) -> TextClassifier:
    """A classifier from all rows with label 0 or 1 and an id.

    About ``most`` rows of each label give the first model. If there are no more, it is the result. Else
    three quarters of all rows train it further, and the others give the thresholds.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    rows = stored(rows.where("id is not null and label in (0, 1)"))
    sizes = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    more = len(sizes) == 2 and max(sizes.values()) > most
    held = F.pmod(F.xxhash64("id", F.lit("held")), F.lit(HELD_BACK)) == 0
    first = rows.where(~held) if more else rows
    parts = [bounded_sample(first.where(F.col("label") == value), "id", most) for value in (0, 1)]
    draw = F.xxhash64("id", F.lit("order")).alias("draw")
    sample = parts[0].union(parts[1]).select(draw, "text", "label").toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    labels = sample["label"].to_numpy().astype(np.int64)
    model = TextClassifier(sample["text"].combine_chunks(), labels, languages)
    if more and len(np.unique(labels)) == 2:
        for _ in range(PASSES):
            _train_further(model, rows.where(~held), sizes[1] / sum(sizes.values()))
        _find_thresholds(model, rows.where(held))
    model.squares = None  # only for training
    return model


def _train_further(model: TextClassifier, rows: DataFrame, share: float) -> None:
    """Add the mean of what each task's texts change in a copy of the model.

    An embedding changes by the mean over the tasks that have its words, all else by that over all tasks.
    """
    model.tables = None

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, draw = copy.deepcopy(model), np.random.default_rng(5)
        for batch in batches:
            for begin, end in words.runs(batch["text"], words.RUN_BYTES // 2):
                labels = batch["label"].slice(begin, end - begin).to_numpy().astype(np.int64)
                own._train(batch["text"].slice(begin, end - begin), labels, draw, share, epochs=1)
        changes = [new - old for new, old in zip(own._parameters(), model._parameters())]
        blocks = [changes[0][k : k + BLOCK] for k in range(0, len(changes[0]), BLOCK)]
        blocks.append(np.concatenate([change.ravel() for change in changes[1:]])[None])
        packed = pa.array([words.pack(block.ravel()) for block in blocks], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), packed], ["block", "change"])

    def mean(key: tuple, tasks: pa.Table) -> pa.Table:
        total, count = 0.0, 0
        for packed in tasks["change"]:
            change = words.unpack(packed.as_py(), np.float32)
            change = change.reshape(BLOCK if len(change) == BLOCK * SIZE else 1, -1)
            total = total + change.astype(np.float64)
            count = count + change.any(axis=1, keepdims=True)
        change = (total / np.maximum(count, 1)).astype(np.float32)
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "change": [change.tobytes()]})

    kind = "block int, change binary"
    changes = rows.select("text", "label").mapInArrow(trained, kind).groupBy("block").applyInArrow(mean, kind)
    found = {row["block"]: np.frombuffer(row["change"], np.float32) for row in changes.collect()}
    rest = found.pop(len(model.embedding) // BLOCK, np.zeros(0, np.float32))
    for block, change in found.items():
        model.embedding[block * BLOCK : (block + 1) * BLOCK] += change.reshape(BLOCK, SIZE)
    at = 0
    for values in model._parameters()[1:] if len(rest) else []:
        values += rest[at : at + values.size].reshape(values.shape)
        at += values.size


def _find_thresholds(model: TextClassifier, rows: DataFrame) -> None:
    """Thresholds from all these rows; logits are rounded, so that their number is bounded."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.runs(batch["text"], run_size(model.languages) // 2):
                found = words.find_words(batch["text"].slice(begin, end - begin))
                steps = np.rint(np.clip(model.logits(found), -LARGEST, LARGEST) * STEPS).astype(np.int32)
                language = pa.array(model.languages.main_languages(found).astype(np.int32))
                label = batch["label"].slice(begin, end - begin).cast(pa.int32())
                yield pa.RecordBatch.from_arrays([language, pa.array(steps), label], ["language", "step", "label"])

    found = rows.select("text", "label").mapInArrow(judged, "language int, step int, label int")
    ones = F.sum("label").alias("ones")
    counts = found.groupBy("language", "step").agg(ones, F.sum(1 - F.col("label")).alias("zeros")).toArrow()
    if len(counts):
        language, step, one, zero = (counts[name].to_numpy() for name in ("language", "step", "ones", "zeros"))
        model.set_thresholds(language, step / STEPS, one, zero)


def score_toxicity(
    docs: DataFrame, model: TextClassifier, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id column and ``score`` of every text, 0.5 or more if it is likely toxic.

    Null and empty texts have a low score, as no filter finds anything in them.
    """

    size = run_size(model.languages) // 2

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.runs(batch["text"], size):
                rows = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], pa.array(model.score(rows["text"]))], names=["id", "score"]
                )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_col)
