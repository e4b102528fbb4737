"""Subword ids of many texts, with each distinct stretch between blanks encoded once.

The tokenizers used here never join characters across a blank that has no other white space
beside it: what follows such a blank, and the blank itself, is encoded alike wherever it stands.
Texts are therefore split there, and only stretches not met before go to the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from . import words

#: Encoded stretches that a Python worker keeps, about 40 bytes each.
KEPT = 1 << 19
#: Stretches given to a tokenizer at once; its results are far larger than the ids.
AT_ONCE = 1 << 13


def _safe_before() -> np.ndarray:
    """By the two bytes before a blank: whether they end a character that isn't white space."""
    safe = np.zeros((256, 256), dtype=bool)
    safe[:, 0x21:0x7F] = True
    safe[0xC3:0xE0, 0x80:0xC0] = True  # two-byte characters; white space starts with C2, E1-E3
    return safe


def _safe_after() -> np.ndarray:
    """By the byte after a blank: whether it opens a character that isn't white space."""
    safe = np.zeros(256, dtype=bool)
    safe[0x21:0x7F] = True
    safe[0xC3:0xE0] = True
    return safe


_BEFORE, _AFTER = _safe_before(), _safe_after()


def stretches(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where stretches start: at each text, and at each blank that stands alone inside one."""
    starts = texts[:-1][np.diff(texts) > 0]
    blanks = np.flatnonzero(data[2:-1] == 0x20) + 2
    blanks = blanks[_BEFORE[data[blanks - 2], data[blanks - 1]] & _AFTER[data[blanks + 1]]]
    # A blank next to the edge of a text has another text's bytes beside it.
    near = np.searchsorted(texts, blanks, side="right")
    blanks = blanks[(blanks - texts[near - 1] >= 2) & (blanks + 1 < texts[near])]
    return np.sort(np.concatenate([starts, blanks]))


class StretchEncoder:
    """Encodes texts through ``encode``, which maps a list of strings to lists of ids.

    ``encode(strings, opening)`` is told whether the strings open a text, for tokenizers that
    treat the first word in a way of its own.
    """

    def __init__(self, encode: Callable[[list[str], bool], list], at_once: int = AT_ONCE):
        self.encode = encode
        self.at_once = at_once
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.begins = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the offset of each text in them."""
        data, texts = words.text_bytes(column)
        starts = stretches(data, texts)
        if not len(starts):
            return self.ids[:0], np.zeros(len(texts), dtype=np.int64)
        ends = np.append(starts[1:], len(data))
        hashes = words.hash_spans(data, starts, ends)
        opening = np.isin(starts, texts)
        hashes[opening] = words.mix(hashes[opening] + np.uint64(1))
        self._learn(data, starts, ends, hashes, opening)
        at = np.searchsorted(self.hashes, hashes)
        sizes = self.sizes[at]
        total = np.append(0, np.cumsum(sizes))
        places = np.arange(total[-1]) + np.repeat(self.begins[at] - total[:-1], sizes)
        return self.ids[places], total[np.searchsorted(starts, texts)]

    def _learn(self, data, starts, ends, hashes, opening) -> None:
        if len(self.hashes) > KEPT:
            self._forget()
        new, first = np.unique(hashes, return_index=True)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, new), len(self.hashes) - 1)
            first = first[self.hashes[at] != new]
        raw, ids = data.tobytes(), []
        order = []
        for opens in (False, True):
            chosen = first[opening[first] == opens]
            texts = [raw[s:e].decode() for s, e in zip(starts[chosen].tolist(), ends[chosen].tolist())]
            for begin in range(0, len(texts), self.at_once):
                ids += self.encode(texts[begin : begin + self.at_once], opens)
            order.append(hashes[chosen])
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        flat = np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=int(sizes.sum()))
        begins = np.cumsum(sizes) - sizes + len(self.ids)
        hashes = np.concatenate([self.hashes, *order])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.begins = np.concatenate([self.begins, begins])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, flat])
