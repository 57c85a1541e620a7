"""Find maximal repetitions (runs) in a symbol sequence using Kruskal-style union-find on suffixes.

Adjacent suffixes in the suffix array are joined by an edge weighted by the length of their longest
common prefix (LCP). Edges are processed in descending LCP order, and each merges two suffix
classes, whose positions are kept sorted. Two positions that become adjacent in a merge have exactly
the edge's LCP. If their distance is at most that LCP, the text repeats between them with that
distance as its period.

This period is minimal: a smaller one would already have placed another position between the two.
Every run is found exactly once at its left boundary, so seeds elsewhere can be skipped.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain
from math import inf

import numpy as np

from formtally.llm.hashing import run_starts

CHUNK_POSITIONS = 1024


class OrderedPositions:
    """A sorted set of positions, stored in chunks so that an insert shifts few elements."""

    __slots__ = ("_chunks", "_lasts", "_size")

    def __init__(self, position: int):
        self._chunks = [[position]]
        self._lasts = [inf]
        self._size = 1

    def __len__(self) -> int:
        return self._size

    def __iter__(self) -> Iterator[int]:
        return chain.from_iterable(self._chunks)

    def add(self, position: int) -> tuple[float, float]:
        """Insert a new position and return its predecessor and successor (-inf or inf if none)."""
        chunk_idx = bisect_left(self._lasts, position)
        chunk = self._chunks[chunk_idx]
        idx = bisect_left(chunk, position)
        predecessor = (
            chunk[idx - 1] if idx else self._lasts[chunk_idx - 1] if chunk_idx else -inf
        )
        successor = chunk[idx] if idx < len(chunk) else inf
        chunk.insert(idx, position)
        self._size += 1
        if len(chunk) > CHUNK_POSITIONS:
            mid = len(chunk) // 2
            self._chunks[chunk_idx : chunk_idx + 1] = chunk[:mid], chunk[mid:]
            self._lasts.insert(chunk_idx, chunk[mid - 1])
        return predecessor, successor


class SuffixClasses:
    """Union-find over suffix positions, using union by size."""

    def __init__(self) -> None:
        self._classes: dict[int, OrderedPositions] = {}

    def unite(self, left: int, right: int) -> list[tuple[float, float]]:
        """Merge two classes and return the adjacent pairs that have one position from each."""
        smaller, larger = sorted((self._find(left), self._find(right)), key=len)
        padded, pairs = [-inf, *smaller, inf], []
        for prev_position, position, next_position in zip(
            padded, padded[1:], padded[2:]
        ):
            self._classes[position] = larger
            predecessor, successor = larger.add(position)
            if predecessor > prev_position:
                pairs.append((predecessor, position))
            if successor < next_position:
                pairs.append((position, successor))
        return pairs

    def _find(self, position: int) -> OrderedPositions:
        if position not in self._classes:
            self._classes[position] = OrderedPositions(position)
        return self._classes[position]


def find_maximal_runs(
    symbols: np.ndarray, min_length: int
) -> list[tuple[int, int, int]]:
    """Return the maximal runs as sorted ``(start, period, length)`` tuples.

    A run must span at least two periods and ``min_length`` symbols. Symbols must be non-negative.
    Multiple texts may be concatenated if their alphabets are disjoint.
    """
    # Append a unique sentinel, which also precedes the first symbol via index -1.
    symbols = np.append(symbols, -1).astype(np.int64)
    text = memoryview(symbols)
    classes = SuffixClasses()
    runs = []
    edges = np.fromiter(
        _find_lcp_links(symbols, (min_length + 1) // 2), np.dtype((np.int64, 3))
    )
    for lcp, suffix, predecessor in zip(
        *map(memoryview, edges[np.argsort(-edges[:, 0])].T)
    ):
        for start, repeat_start in classes.unite(suffix, predecessor):
            period = repeat_start - start
            if (
                min_length - lcp <= period <= lcp
                and text[start - 1] != text[repeat_start - 1]
            ):
                runs.append((start, period, period + lcp))
    return sorted(runs)


def _find_lcp_links(
    symbols: np.ndarray, min_lcp: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(lcp, suffix, predecessor)`` for adjacent suffix array entries that can seed a run.

    A pair must share at least ``min_lcp`` symbols, as a run does with itself shifted by one period.
    It is skipped if all suffixes with that prefix are preceded by the same symbol, since none of
    them can then be the left boundary of a run.
    """
    suffix_array, classes = _sort_suffixes(symbols, min_lcp)
    suffixes = suffix_array[1:]
    predecessors = suffix_array[:-1]
    same_prefix = classes[suffixes] == classes[predecessors]
    suffixes = suffixes[same_prefix]
    predecessors = predecessors[same_prefix]
    is_left_diverse = np.zeros(len(symbols), bool)
    is_left_diverse[
        classes[suffixes[symbols[suffixes - 1] != symbols[predecessors - 1]]]
    ] = True
    indices = np.flatnonzero(is_left_diverse[classes[suffixes]])
    indices = indices[np.argsort(suffixes[indices])]
    # As in Kasai's algorithm, the end of the common prefix never decreases in text order.
    text, match_end = memoryview(symbols), 0
    for suffix, predecessor in zip(
        suffixes[indices].tolist(), predecessors[indices].tolist()
    ):
        match_end = max(match_end, suffix + min_lcp)
        while text[match_end] == text[match_end - suffix + predecessor]:
            match_end += 1
        yield match_end - suffix, suffix, predecessor


def _sort_suffixes(symbols: np.ndarray, min_lcp: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and, per position, a class id for its first ``min_lcp`` symbols.

    Uses prefix doubling. A rank is the first index of a group of equal prefixes. Each round
    re-sorts only the tied suffixes, by the rank at an offset of up to the prefix length sorted
    so far.
    """
    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    ranks = classes = np.empty(len(symbols), np.int64)
    keys, prefix_len = symbols, 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied[sort_order]]
        starts = run_starts(keys[sort_order])
        sizes = np.diff(starts, append=len(tied))
        ranks[suffix_array[tied]] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        if prefix_len == min_lcp:
            classes = ranks.copy()
        step = (
            min(prefix_len, min_lcp - prefix_len)
            if prefix_len < min_lcp
            else prefix_len
        )
        keys = (
            ranks[suffix_array[tied]] * len(symbols) + ranks[suffix_array[tied] + step]
        )
        prefix_len += step
    return suffix_array, classes
