"""Seed chaining and word-level alignment between a document and its source."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, product, takewhile
from math import inf
from typing import NamedTuple

# X-drop threshold, in edits: stop extending once the score falls this far below the best score.
DROP_EDITS = 2

# Edit penalty, in words, beyond the outermost seeds, where a single word may match by chance.
END_EDIT_COST = 2

# An extension with no matching words terminates within this many words.
_INITIAL_LOOKAHEAD = DROP_EDITS * END_EDIT_COST + 1

# Candidate extensions of an alignment, as (document word count, source word count, edit count).
Ends = list[tuple[int, int, int]]


class Run(NamedTuple):
    """An exact word match at ``start`` in a document and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length

    @property
    def shift(self) -> int:
        return self.start - self.source_start


class Alignment(NamedTuple):
    """Two aligned word spans and their number of substitutions, insertions and deletions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class PrefixMaxTree:
    """A Fenwick tree for exclusive prefix-maximum queries in logarithmic time."""

    def __init__(self, size: int, min_value: tuple):
        self._lowest = min_value
        self._nodes = [min_value] * (size + 1)

    def put(self, index: int, value: tuple) -> None:
        node = index + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], value)
            node += node & -node

    def below(self, index: int) -> tuple:
        best = self._lowest
        while index:
            best = max(best, self._nodes[index])
            index -= index & -index
        return best


def find_best_chains(
    runs: list[Run], seed_size: int, gap_cost: float
) -> Iterator[list[Run]]:
    """Partition sorted runs into collinear chains, yielding the highest-scoring chain first.

    A chain's score is its total run length minus ``gap_cost`` per word skipped in either document.
    The gap penalty separates into one term per adjacent run, so a run's best predecessor is a
    prefix maximum over source positions, among the runs that precede it in the document. Runs may
    overlap by less than one seed. Ties are broken in favor of the latest predecessor.
    """
    if len(runs) == 1:
        yield runs
        return
    last_seed_starts = sorted(run.source_end - seed_size for run in runs)
    tree = PrefixMaxTree(len(runs), (0.0, -1))
    origin = min(run.start + run.source_start for run in runs)
    pending = sorted(range(len(runs)), key=lambda index: -runs[index].end)
    scores, predecessors = [], []
    for run in runs:
        while runs[pending[-1]].end - seed_size < run.start:
            prev = runs[index := pending.pop()]
            score = scores[index] + gap_cost * (prev.end + prev.source_end - origin)
            tree.put(
                bisect_left(last_seed_starts, prev.source_end - seed_size),
                (score, index),
            )
        score, predecessor = tree.below(bisect_left(last_seed_starts, run.source_start))
        gain = score - gap_cost * (run.start + run.source_start - origin)
        scores.append(run.length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)

    unassigned = set(range(len(runs)))
    for index in sorted(unassigned, key=lambda index: -scores[index]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(runs[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def split_at_gaps(chain: list[Run], max_gap: int) -> Iterator[list[Run]]:
    """Split a chain wherever it skips more than ``max_gap`` words in either document."""
    first = 0
    for index in range(1, len(chain)):
        prev, run = chain[index - 1], chain[index]
        if max(run.start - prev.end, run.source_start - prev.source_end) > max_gap:
            yield chain[first:index]
            first = index
    yield chain[first:]


def words_per_edit(min_identity: float) -> float:
    """Return the minimum alignment length per edit, with a tolerance for rounding error."""
    return 1 / (1 - min_identity + 1e-12)


def extend_chain(
    words: Sequence[int],
    source: Sequence[int],
    chain: list[Run],
    seed_size: int,
    max_gap: int,
    min_shift: float = -inf,
) -> list[Run]:
    """Extend a chain in both directions over shared seeds, wherever those first occurred.

    The source stays at least ``min_shift`` words behind to avoid aligning a text with itself.
    """
    first, last = chain[0], chain[-1]
    before = words[: first.start][::-1], source[: first.source_start][::-1]
    left = (
        Run(first.start - run.end, first.source_start - run.source_end, run.length)
        for run in _iter_next_runs(*before, seed_size, max_gap)
    )
    right = (
        Run(last.end + run.start, last.source_end + run.source_start, run.length)
        for run in _iter_next_runs(
            words[last.end :], source[last.source_end :], seed_size, max_gap
        )
    )

    def take_valid_runs(runs: Iterator[Run]) -> list[Run]:
        return list(takewhile(lambda run: run.shift >= min_shift, runs))

    return [*take_valid_runs(left)[::-1], *chain, *take_valid_runs(right)]


def align(
    words: Sequence[int],
    source: Sequence[int],
    chain: list[Run],
    min_identity: float,
    min_words: int = 0,
    min_shift: float = -inf,
) -> Iterator[Alignment]:
    """Cover a chain with the longest subchains that meet ``min_identity``, and extend their ends.

    Every run belongs to an alignment. Alignments overlap when that bridges an additional gap. A
    weak extension, whose matches do not offset its edits, is used only to reach ``min_words``.
    """
    edit_cost = words_per_edit(min_identity)
    runs, cumulative_edits = [chain[0]], [0]
    for run in chain[1:]:
        last = runs[-1]
        overlap = max(last.end - run.start, last.source_end - run.source_start, 0)
        run = Run(run.start + overlap, run.source_start + overlap, run.length - overlap)
        gaps = words[last.end : run.start], source[last.source_end : run.source_start]
        if distance := edit_distance(*gaps):
            runs.append(run)
            cumulative_edits.append(cumulative_edits[-1] + distance)
        else:
            runs[-1] = last._replace(length=run.end - last.start)
    for first, last in _find_longest_subchains(runs, cumulative_edits, edit_cost):
        head, tail = runs[first], runs[last]
        core_edits = cumulative_edits[last] - cumulative_edits[first]
        core = Alignment(
            head.start, tail.end, head.source_start, tail.source_end, core_edits
        )
        before = words[: head.start][::-1], source[: head.source_start][::-1]
        after = words[tail.end :], source[tail.source_end :]
        # Stop extending once the net edit cost uses up the core's slack plus ``min_words``.
        budget = edit_cost, tail.end - head.start - core_edits * edit_cost + min_words
        left_ends, weak_left = _find_extensions(
            *before, min_shift - head.shift, inf, *budget
        )
        right_ends, weak_right = _find_extensions(
            *after, -inf, tail.shift - min_shift, *budget
        )
        best = _find_longest_extended_alignment(core, left_ends, right_ends, edit_cost)
        if best.end - best.start < min_words and (weak_left or weak_right):
            candidates = _iter_extended_alignments(
                core, left_ends + weak_left, right_ends + weak_right, edit_cost
            )
            eligible = (
                match for match in candidates if match.end - match.start >= min_words
            )
            best = min(eligible, key=lambda match: match.edits, default=best)
        yield best


def edit_distance(words: Sequence[int], source: Sequence[int]) -> int:
    """Return the Levenshtein distance between two sequences.

    Uses Myers' bit-vector algorithm, which stores each column of the dynamic programming table as
    bitmasks of its positive (``vp``) and negative (``vn``) vertical deltas.
    """
    match_masks: dict[int, int] = {}
    for pos, word in enumerate(words):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    vp = column_mask = (1 << len(words)) - 1
    vn = 0
    for word in source:
        xv = match_masks.get(word, 0) | vn
        d0 = ((xv & vp) + vp) ^ vp | xv
        hp = (vn | ~(d0 | vp)) << 1 | 1
        vp = ((vp & d0) << 1 | ~(d0 | hp)) & column_mask
        vn = hp & d0 & column_mask
    return len(source) + vp.bit_count() - vn.bit_count()


def _iter_next_runs(
    words: Sequence[int], source: Sequence[int], seed_size: int, max_gap: int
) -> Iterator[Run]:
    """Yield the common prefix, if any, then each next-nearest run of ``seed_size`` or more words."""

    def get_seeds(sequence: Sequence[int], start: int) -> list[tuple]:
        lookahead = list(sequence[start : start + max_gap + seed_size])
        return list(zip(*(lookahead[offset:] for offset in range(seed_size))))

    start = source_start = 0
    while True:
        run = Run(
            start,
            source_start,
            _extend_diagonal(words, source, source_start - start, start) - start,
        )
        if run.length:
            yield run
        doc_seeds, source_seeds = get_seeds(words, run.end), get_seeds(
            source, run.source_end
        )
        gaps = [
            (doc_seeds.index(seed), source_seeds.index(seed))
            for seed in set(doc_seeds).intersection(source_seeds)
        ]
        if not gaps:
            return
        gap = min(gaps, key=lambda gap: (max(gap), gap))
        start, source_start = run.end + gap[0], run.source_end + gap[1]


def _find_longest_subchains(
    runs: list[Run], cumulative_edits: list[int], edit_cost: float
) -> Iterator[tuple[int, int]]:
    """Yield first and last run indices of subchains with at least ``edit_cost`` words per edit."""
    end_scores = [
        run.end - edit_cost * count for run, count in zip(runs, cumulative_edits)
    ]
    suffix_max = list(accumulate(reversed(end_scores), max))
    furthest = [
        len(runs) - 1 - bisect_left(suffix_max, run.start - edit_cost * count)
        for run, count in zip(runs, cumulative_edits)
    ]
    first = 0
    while first < len(runs):
        last = furthest[first]
        yield first, last
        next_first = max(range(first, last + 1), key=furthest.__getitem__)
        first = next_first if furthest[next_first] > last else last + 1


def _iter_extended_alignments(
    core: Alignment, left_ends: Ends, right_ends: Ends, edit_cost: float
) -> Iterator[Alignment]:
    """Yield ``core`` extended by each pair of ends that keeps ``edit_cost`` words per edit."""
    for left, right in product(left_ends, right_ends):
        start = core.start - left[0]
        end = core.end + right[0]
        if (edits := core.edits + left[2] + right[2]) * edit_cost <= end - start:
            source_span = core.source_start - left[1], core.source_end + right[1]
            yield Alignment(start, end, *source_span, edits)


def _find_longest_extended_alignment(
    core: Alignment, left_ends: Ends, right_ends: Ends, edit_cost: float
) -> Alignment:
    """Return the longest result of ``_iter_extended_alignments`` without testing every pair.

    The ends must be sorted by increasing length.
    """
    net_costs = (
        edits * edit_cost - length for length, _, edits in reversed(right_ends)
    )
    suffix_min = list(accumulate(net_costs, min))[::-1]
    candidates = []
    for left in left_ends:
        slack = core.end - core.start + left[0] - (core.edits + left[2]) * edit_cost
        if cutoff := bisect_right(suffix_min, slack):
            candidates += _iter_extended_alignments(
                core, [left], [right_ends[cutoff - 1]], edit_cost
            )
    return max(candidates, key=lambda alignment: alignment.end - alignment.start)


def _find_extensions(
    words: Sequence[int],
    source: Sequence[int],
    min_diagonal: float,
    max_diagonal: float,
    edit_cost: float,
    slack: float,
) -> tuple[Ends, Ends]:
    """Return the strong and weak extensions found by aligning prefixes of the two sequences.

    Strong extensions outscore all shorter ones; weak ones merely end in matching words. Both stay
    between ``min_diagonal`` and ``max_diagonal``, and fall at most ``slack`` words short of having
    ``edit_cost`` words per edit.
    """
    if set(words[:_INITIAL_LOOKAHEAD]).isdisjoint(source[:_INITIAL_LOOKAHEAD]):
        return [(0, 0, 0)], []
    best_score = _extend_diagonal(words, source, 0, 0)
    wavefront, edits, strong, weak = (
        {0: best_score},
        0,
        [(best_score, best_score, 0)],
        [],
    )
    while wavefront:
        wavefront, edits = _advance_wavefront(words, source, wavefront), edits + 1
        wavefront.pop(min_diagonal - 1, None)
        wavefront.pop(max_diagonal + 1, None)
        penalty = edits * END_EDIT_COST
        for diagonal, pos in wavefront.items():
            source_pos = pos + diagonal
            if pos - penalty > best_score:
                best_score = pos - penalty
                strong.append((pos, source_pos, edits))
            elif pos and source_pos and words[pos - 1] == source[source_pos - 1]:
                weak.append((pos, source_pos, edits))
        prune_threshold = max(
            best_score + penalty - DROP_EDITS * END_EDIT_COST, edits * edit_cost - slack
        )
        wavefront = {
            diagonal: pos
            for diagonal, pos in wavefront.items()
            if pos > prune_threshold
        }
    return strong, weak


def _advance_wavefront(
    words: Sequence[int], source: Sequence[int], wavefront: dict[int, int]
) -> dict[int, int]:
    """Return the furthest position in ``words`` reachable on each diagonal with one more edit."""
    next_wavefront: dict[int, int] = {}
    for diagonal, pos in wavefront.items():
        for next_diagonal, next_pos in (
            (diagonal - 1, pos + 1),
            (diagonal, pos + 1),
            (diagonal + 1, pos),
        ):
            if next_wavefront.get(next_diagonal, -1) < next_pos <= len(
                words
            ) and next_pos + next_diagonal <= len(source):
                next_wavefront[next_diagonal] = next_pos
    return {
        diagonal: _extend_diagonal(words, source, diagonal, next_pos)
        for diagonal, next_pos in next_wavefront.items()
    }


def _extend_diagonal(
    words: Sequence[int], source: Sequence[int], diagonal: int, pos: int
) -> int:
    stop = min(len(words), len(source) - diagonal)
    while pos < stop and words[pos] == source[pos + diagonal]:
        pos += 1
    return pos
