"""A packing plan for a histogram of lengths, by linear grouping and best fit."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Large lengths are those of which at most this many share a sequence. Where single large pieces
#: leave room that small ones fill well, few large lengths are better; the best of these counts.
SHARES = (2, 8)
GROUPS = 128
#: Stop generating configurations when the best new one would save less than this part.
CLOSE = 2e-4


class Plan(NamedTuple):
    """Runs of equally long pieces: pieces ``first`` to ``first + count`` of ``length`` go to as
    many sequences from ``sequence`` on, one each, at ``offset``. Ordered by length and first."""

    length: np.ndarray
    first: np.ndarray
    count: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


class _Sequences:
    """Sequences opened so far; those of equal filling side by side count as one block."""

    def __init__(self, capacity: int, counts: np.ndarray):
        self.capacity = capacity
        self.left = counts.copy()  # pieces of each length without a place
        self.used = np.zeros_like(counts)  # pieces of each length with one
        self.opened = 0
        self.free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.runs: list[tuple[int, int, int, int, int]] = []

    def put(self, length: int, block: tuple[int, int], free: int) -> tuple[int, int]:
        """Give each sequence of the block a piece, as far as there are pieces; return the rest."""
        start, size = block
        count = min(size, int(self.left[length]))
        self.runs.append((length, int(self.used[length]), count, start, self.capacity - free))
        self.left[length] -= count
        self.used[length] += count
        self.free[free - length].append((start, count))
        return start + count, size - count

    def open(self, count: int) -> tuple[int, int]:
        self.opened += count
        return self.opened - count, count

    def best_fit(self, length: int) -> None:
        """Place all pieces of this length where the least room is left, opening sequences last."""
        while self.left[length]:
            free = next((f for f in range(length, self.capacity + 1) if self.free[f]), None)
            if free is None:
                share = self.capacity // length
                self.free[self.capacity].append(self.open(-(-int(self.left[length]) // share)))
                continue
            rest = self.put(length, self.free[free].pop(), free)
            if rest[1]:
                self.free[free].append(rest)


def make_plan(counts: np.ndarray, capacity: int) -> Plan:
    """Places for ``counts[n]`` pieces of each length ``n`` from 1 to ``capacity``."""
    plans = [_fill_all(counts, capacity, -(-capacity // shares)) for shares in SHARES]
    runs = np.array(min(plans, key=lambda x: x.opened).runs, dtype=np.int64).reshape(-1, 5)
    return Plan(*runs[np.lexsort((runs[:, 1], runs[:, 0]))].T)


def _fill_all(counts: np.ndarray, capacity: int, large: int) -> _Sequences:
    done = _Sequences(capacity, counts)
    sizes, member = round_up(counts, large)
    if len(sizes):
        demand = np.array([counts[m].sum() for m in member], dtype=float)
        for configuration, times in configurations(sizes, demand, capacity):
            _substitute(done, configuration, times, sizes, member)
    for length in range(capacity, 0, -1):
        done.best_fit(length)
    return done


def round_up(counts: np.ndarray, large: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sizes that large lengths are rounded up to, and the lengths of each, longest first.

    The pieces from the longest down are cut into groups of equal cardinality. A length that
    fills several groups is one size.
    """
    lengths = np.flatnonzero(counts[large:])[::-1] + large
    above = np.cumsum(counts[lengths]) - counts[lengths]
    group = above * GROUPS // max(int(counts[lengths].sum()), 1)
    opens = np.append(True, group[1:] != group[:-1])[: len(lengths)]
    members = np.split(lengths, np.flatnonzero(opens)[1:]) if len(lengths) else []
    return lengths[opens], members


def configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Configurations (pieces of each size) and how often to use each, whole times only.

    Solves the linear programme "fewest sequences that hold the demand". Dual prices say what a
    place of each size is worth; a knapsack over them finds the configuration that helps most.
    """
    basis = np.diag(capacity // sizes).astype(float)
    times = demand / basis.diagonal()
    while True:
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, new = fill(sizes, worth, capacity)
        if value <= 1 + CLOSE:
            break
        change = np.linalg.solve(basis, new)
        ratio = np.full(len(sizes), np.inf)
        np.divide(times, change, out=ratio, where=change > 1e-9)
        leaves = int(ratio.argmin())
        times = np.maximum(times - ratio[leaves] * change, 0)
        times[leaves] = ratio[leaves]
        basis[:, leaves] = new
    order = np.argsort(-times)
    return [(basis[:, k].round().astype(int), int(times[k] + 1e-6)) for k in order if times[k] >= 1]


def fill(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of one sequence."""
    best = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    rising = sizes[::-1]
    value = worth[::-1]
    fits = np.searchsorted(rising, np.arange(capacity + 1), side="right")
    for room in range(int(rising[0]), capacity + 1):
        options = best[room - rising[: fits[room]]] + value[: fits[room]]
        k = int(options.argmax())
        best[room], last[room] = options[k], k
        if best[room - 1] >= best[room]:
            best[room], last[room] = best[room - 1], -2
    chosen = np.zeros(len(sizes))
    room = capacity
    while room > 0 and last[room] != -1:
        if last[room] == -2:
            room -= 1
        else:
            chosen[len(sizes) - 1 - last[room]] += 1
            room -= int(rising[last[room]])
    return best[capacity], chosen


def _substitute(
    done: _Sequences, configuration: np.ndarray, times: int, sizes: np.ndarray, member: list
) -> None:
    """Open sequences for a configuration and put actual pieces where it has rounded ones."""
    blocks = [(*done.open(times), done.capacity)]
    for size in np.repeat(np.arange(len(sizes)), configuration):
        filled = []
        for start, count, free in blocks:
            for length in member[size]:
                if count and done.left[length]:
                    before = count
                    start, count = done.put(length, (start, count), free)
                    done.free[free - length].pop()
                    filled.append((start - (before - count), before - count, free - length))
            if count:
                filled.append((start, count, free))
        blocks = filled
    for start, count, free in blocks:
        done.free[free].append((start, count))
