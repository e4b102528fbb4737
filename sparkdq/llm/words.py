"""Words of many texts at once, as arrays of byte positions and 64-bit hashes.

A word is a maximal run of characters other than the blank and the control characters tab,
line feed, vertical tab, form feed and carriage return. All of these are single bytes in UTF-8,
so words can be found in the raw bytes of an Arrow string column without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled in runs of about this many bytes; one longer text is a run of its own.
RUN_BYTES = 2 << 20

IS_BLANK = np.zeros(256, dtype=bool)
IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that its powers can be divided out again
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(11)).integers(
    1, 1 << 63, size=256, dtype=np.uint64
)


class Words(NamedTuple):
    """Words of a run of texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # the bytes of all texts, end to end
    texts: np.ndarray  # byte offsets of the texts, one more than there are texts
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body else np.zeros(0, dtype=np.uint8)
    if not len(column):
        return data[:0], np.zeros(1, dtype=np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(column: pa.Array | pa.ChunkedArray, size: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about ``size`` bytes each."""
    _, offsets = text_bytes(column)
    begin, rows = 0, len(offsets) - 1
    while begin < rows:
        end = int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1
        end = min(max(end, begin + 1), rows)
        yield begin, end
        begin = end


def find_words(column: pa.Array | pa.ChunkedArray) -> Words:
    data, texts = text_bytes(column)
    blank = IS_BLANK[data]
    opens = np.ones(len(data) + 1, dtype=bool)  # a word may open here: after a blank or text start
    opens[1:-1] = blank[:-1]
    opens[texts] = True
    starts = np.flatnonzero(opens[:-1] & ~blank)
    closes = np.ones(len(data) + 1, dtype=bool)
    closes[:-1] = blank
    closes[texts] = True
    ends = np.flatnonzero(closes[1:] & ~blank) + 1
    return Words(data, texts, starts, ends, np.searchsorted(starts, texts))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False
) -> np.ndarray:
    """A 64-bit hash of each byte span; spans come in order of their starts.

    Prefix sums of a polynomial over the bytes give every span's sum in constant time; dividing
    by the power at its start makes equal spans hash alike wherever they stand.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    values = _BYTE_VALUES[LOWER] if lower else _BYTE_VALUES
    begin = 0
    while begin < len(starts):
        origin = starts[begin]
        end = max(int(np.searchsorted(starts, origin + (1 << 18))), begin + 1)
        s, e = starts[begin:end] - origin, ends[begin:end] - origin
        size = int(e.max())
        power = _powers(_BASE, size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(values[data[origin : origin + size]] * power[:size], out=sums[1:])
        out[begin:end] = (sums[e] - sums[s]) * _powers(_BASE_INVERSE, size)[s]
        begin = end
    return mix(out)


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, size: int) -> np.ndarray:
    """``base ** k`` modulo 2**64 for k up to ``size``; the common sizes are kept."""
    known = _known_powers.get(int(base))
    if known is not None and len(known) > size:
        return known
    table = np.full(max(size, 1 << 19) + 1, base, dtype=np.uint64)
    table[0] = 1
    np.cumprod(table, out=table)
    if size <= 1 << 19:
        _known_powers[int(base)] = table
    return table


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every ``width`` consecutive values, by the position of the first."""
    count = max(len(hashes) - width + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total *= _BASE
        total += hashes[k : k + count]
    return mix(total)


def inside(first: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` words over all texts: whether it lies in one text."""
    count = max(int(first[-1]) - width + 1, 0)
    ok = np.ones(count, dtype=bool)
    # A window crosses into the next text when it starts less than ``width`` words before it.
    cut = np.unique(first[1:-1])
    for back in range(1, width):
        at = cut - back
        ok[at[(at >= 0) & (at < count)]] = False
    return ok


def text_of(first: np.ndarray) -> np.ndarray:
    """The text number of every word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def pack(values: np.ndarray) -> bytes:
    """Bytes of an array, most alike first: all top bytes, then all second bytes, and so on.

    Equal top bytes then stand side by side, where the compression of shuffles removes them.
    """
    return values.view(np.uint8).reshape(len(values), values.itemsize).T[::-1].tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, dtype=np.uint8).reshape(size, -1)[::-1]
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)
