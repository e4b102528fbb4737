"""SentencePiece encoding that keeps, for every piece, the bytes of the text it stands for.

A text is normalised through the model's compiled character map: at each position the longest
rule that matches is applied, and every character of the result remembers where its source
starts. The pieces of the normalised text then project back to byte spans of the original.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from . import words
from .subwords import StretchEncoder

SPACE = "▁"  # how pieces write a blank


class CharacterMap:
    """The rules of a compiled character map: a size, a double-array trie and replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, start: int) -> tuple[bytes, int] | None:
        """The replacement and length of the longest rule that matches at ``start``."""
        if not self.units:
            return None
        found = None
        node = self._children(0, self.units[0])
        for end in range(start, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node = self._children(node, unit)
            if unit >> 8 & 1:
                found = self.units[node] & 0x7FFFFFFF, end + 1 - start
        if found is None:
            return None
        at, length = found
        return self.replacements[at : self.replacements.index(0, at)], length

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << (8 if unit & 0x200 else 0))


class Normalizer:
    """Normalises one text as the model asks, with the source byte of each character."""

    def __init__(self, model: ModelProto):
        spec = model.normalizer_spec
        self.rules = CharacterMap(spec.precompiled_charsmap)
        self.squeeze = spec.remove_extra_whitespaces
        self.changes_nothing = not self.rules.units and not self.squeeze

    def __call__(self, text: str) -> tuple[str, list[int]]:
        """The result, and where the source of each of its characters and of its end starts."""
        data, out, sources, at = text.encode(), [], [], 0
        after_blank = self.squeeze
        while at < len(data):
            rule = self.rules.longest(data, at)
            if rule is None:
                length = 1 + sum(data[at] >= lead for lead in (0xC0, 0xE0, 0xF0))
                new = data[at : at + length].decode()
            else:
                new, length = rule[0].decode(), rule[1]
            if after_blank:
                new = new.lstrip(" ")
            out.append(new)
            sources += [at] * len(new)
            if new:
                after_blank = self.squeeze and new.endswith(" ")
            at += length
        result, end = "".join(out), len(data)
        if self.squeeze:
            kept = result.rstrip(" " + SPACE)
            end = sources[len(kept)] if len(kept) < len(result) else end
            result, sources = kept, sources[: len(kept)]
        return result, [*sources, end]


class PieceEncoder:
    """Ids, spans and decoded texts for a string column."""

    def __init__(self, content: bytes):
        model = ModelProto.FromString(content)
        pieces = [piece.piece for piece in model.pieces]
        if not model.trainer_spec.byte_fallback or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model must spell unknown characters as bytes and put blanks first")
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the model must not join words")
        self.normalize = Normalizer(model)
        self.decode = SentencePieceProcessor(model_proto=content).decode
        kind = np.array([piece.type for piece in model.pieces])
        self.is_byte = kind == ModelProto.SentencePiece.BYTE
        value = [int(p[3:5], 16) if b else 0 for p, b in zip(pieces, self.is_byte)]
        self.continues = self.is_byte & (np.array(value) >> 6 == 2)
        self.characters = np.array([len(piece) for piece in pieces])

        opening_blank = " " if model.normalizer_spec.add_dummy_prefix else ""
        spec = model.normalizer_spec  # texts come normalised
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        plain = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.opens_blank = len(opening_blank)
        self.encode = StretchEncoder(
            lambda texts, opens: plain.encode(
                [opening_blank + text for text in texts] if opens else texts, num_threads=1
            )
        )

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, their offsets by text, and the first and last source byte of each id's span."""
        column, sources = self._normalized(column)
        ids, offsets = self.encode(column)
        _, texts = words.text_bytes(column)
        # An unknown character belongs to the last of its bytes; the others have no span.
        within = np.append(self.continues[ids[1:]], False) if len(ids) else np.zeros(0, bool)
        sizes = np.where(self.is_byte[ids], ~within, self.characters[ids])
        sizes[offsets[:-1][np.diff(offsets) > 0]] -= self.opens_blank
        ends = np.cumsum(sizes)
        row = np.repeat(np.arange(len(column)), np.diff(offsets))
        # Every text has one more source than characters: that of its end.
        return ids, offsets, sources[ends - sizes + row], sources[ends + row]

    def _normalized(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if self.normalize.changes_nothing:
            data, texts = words.text_bytes(column)
            starts = np.flatnonzero((data & 0xC0) != 0x80)
            ends = texts[1:]
            place = np.searchsorted(starts, ends)
            starts -= np.repeat(texts[:-1], np.diff(np.append(0, place)))
            return column, np.insert(starts, place, np.diff(texts))
        done = [self.normalize(text or "") for text in column.to_pylist()]
        sources = [np.array(own) for _, own in done]
        return pa.array([text for text, _ in done], pa.string()), np.concatenate([np.zeros(0, int), *sources])


@lru_cache(maxsize=2)
def piece_encoder(content: bytes) -> PieceEncoder:
    return PieceEncoder(content)


def encode_pieces(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of every text: the id column, ``ids``, ``starts``, ``ends`` and ``decoded``.

    ``ids`` are those of the ``sentencepiece`` library without begin or end ids. Piece ``k``
    stands for the bytes ``starts[k]`` to ``ends[k]`` (not included) of the original text in
    UTF-8; of a character spelled as several byte pieces, the last has the span. ``decoded`` is
    the library's text for the ids. A null text counts as empty. ``model`` is the content of a
    model file.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for begin, end in words.runs(batch["text"]):
                rows = batch.slice(begin, end - begin)
                ids, offsets, starts, ends = encoder(rows["text"])
                bounds = pa.array(offsets.astype(np.int32))
                lists = (
                    pa.ListArray.from_arrays(bounds, pa.array(values.astype(np.int32)))
                    for values in (ids, starts, ends)
                )
                decoded = [encoder.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], *lists, pa.array(decoded, pa.string())],
                    names=["id", "ids", "starts", "ends", "decoded"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    numbers = "ids array<int>, starts array<int>, ends array<int>"
    return rows.mapInArrow(encode, f"id {kind}, {numbers}, decoded string").withColumnRenamed("id", id_col)
