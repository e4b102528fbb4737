"""Token counts of texts under a unigram vocabulary, without making the tokens.

The most likely split of a string ends in some token, before which stands the most likely split
of a shorter prefix. Strings with a common prefix share these results: the distinct stretches of
the texts form a trie, and each of its nodes is scored once, from the scores of its ancestors.
Walking the sorted strings visits the trie depth first, so only the current path is held. Each
string's last node gives its token count, which is kept for further texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from . import words
from .subwords import StretchEncoder

#: How much less likely than the rarest token an unknown character is, as a logarithm.
UNKNOWN = 10.0


class UnigramCounter:
    """``scores`` maps tokens to logarithms of their probability.

    A character that no token spells is as many tokens as it has bytes in UTF-8. Of equally
    likely splits the one with the fewest tokens counts.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN

    def __call__(self, texts: list[str]) -> list[int]:
        order = sorted(range(len(texts)), key=texts.__getitem__)
        counts = [0] * len(texts)
        path = [(0.0, 0)]  # best score and fewest tokens of every prefix of the last text
        before = ""
        for k in order:
            text = texts[k]
            shared, most = 0, min(len(text), len(before))
            while shared < most and text[shared] == before[shared]:
                shared += 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                path.append(self._best(text, end, path))
            counts[k] = path[-1][1]
            before = text
        return counts

    def _best(self, text: str, end: int, path: list[tuple[float, int]]) -> tuple[float, int]:
        score, tokens = -inf, 0
        for start in range(max(end - self.longest, 0), end):
            own = self.scores.get(text[start:end])
            if own is not None:
                total = path[start][0] + own
                # Sums of the same parts in another order may differ in their last digits.
                if total > score + 1e-9 or (total > score - 1e-9 and path[start][1] < tokens - 1):
                    score, tokens = total, path[start][1] + 1
        if text[end - 1] not in self.scores:
            last_score, last_tokens = path[end - 1]
            if last_score + self.unknown > score:
                return last_score + self.unknown, last_tokens + len(text[end - 1].encode())
        return score, tokens


def ranked_scores(model: bytes) -> dict[str, float]:
    """Unigram scores for the pieces of a SentencePiece model.

    A model that merges pairs stores only the rank of its pieces, most frequent first; Zipf's law
    then gives the probabilities. A unigram model's scores are taken as they are.
    """
    content = ModelProto.FromString(model)
    normal = [p for p in content.pieces if p.type == ModelProto.SentencePiece.NORMAL]
    if content.trainer_spec.model_type == content.trainer_spec.UNIGRAM:
        return {piece.piece: piece.score for piece in normal}
    total = log(sum(1 / (rank + 1) for rank in range(len(normal))))
    return {piece.piece: -log(rank + 1) - total for rank, piece in enumerate(normal)}


@lru_cache(maxsize=2)
def _counter(model: bytes) -> StretchEncoder:
    count = UnigramCounter(ranked_scores(model))

    def encode(texts: list[str], opening: bool) -> list[list[int]]:
        first = " " if opening else ""
        return [[n] for n in count([(first + text).replace(" ", "▁") for text in texts])]

    return StretchEncoder(encode, at_once=1 << 18)


def count_tokens(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id column and ``n_tokens`` (long) of every text; null and empty texts have 0.

    ``model`` is the content of a SentencePiece model file, see :func:`ranked_scores`. Texts are
    taken as they are, with a blank put before the first word.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in batches:
            for begin, end in words.runs(batch["text"]):
                rows = batch.slice(begin, end - begin)
                counts, offsets = counter(rows["text"])
                total = np.append(0, np.cumsum(counts, dtype=np.int64))[offsets]
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], pa.array(np.diff(total))], names=["id", "n_tokens"]
                )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(counted, f"id {kind}, n_tokens long").withColumnRenamed("id", id_col)
