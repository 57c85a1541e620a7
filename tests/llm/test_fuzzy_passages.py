"""Test fuzzy passage chaining and alignment against quadratic reference implementations."""

import random
import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from formtally.llm.chaining import Run, align, find_best_chains, edit_distance
from tests.llm.corpora import documents, words

SEED_WORDS, GAP_COST = 4, 0.25


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_periodic_edits(rng, passage, interval):
    """Return a copy with one substitution, deletion or insertion every ``interval`` words."""
    edited = []
    for pos, word in enumerate(passage):
        edit_options = [words(rng, 1), [], [word, *words(rng, 1)]]
        edited += (
            rng.choice(edit_options) if pos % interval == interval // 2 else [word]
        )
    return edited


def replace_words(passage, positions):
    """Return a copy with the words at the given positions substituted."""
    return [
        f"x{word}" if pos in positions else word for pos, word in enumerate(passage)
    ]


def apply_random_edits(rng, passage, num_edits):
    """Return a copy with ``num_edits`` edits at random interior positions."""
    positions = set(rng.sample(range(1, len(passage) - 1), num_edits))
    edited = []
    for pos, word in enumerate(passage):
        edit_options = [words(rng, 1), [], [word, *words(rng, 1)]]
        edited += rng.choice(edit_options) if pos in positions else [word]
    return edited


def merge_seeds(seeds, seed_words):
    """Merge sorted ``(start, source_start)`` seeds that overlap or are adjacent on one diagonal."""
    runs = []
    for start, source_start in seeds:
        if runs and start - runs[-1][0] == source_start - runs[-1][1] <= runs[-1][2]:
            runs[-1][2] = start - runs[-1][0] + seed_words
        else:
            runs.append([start, source_start, seed_words])
    return list(map(Run._make, runs))


def compute_window_distances(text, source):
    """Compute each 50-word window's minimum edit distance to any source span, using full DP."""
    windows = np.lib.stride_tricks.sliding_window_view(text, 50)
    source = np.array(source)
    columns = np.arange(len(source) + 1)
    row = np.zeros((len(windows), len(source) + 1), int)
    for pos in range(50):
        prev_row, row = row, row + 1
        row[:, 1:] = np.minimum(
            row[:, 1:], prev_row[:, :-1] + (windows[:, pos, None] != source)
        )
        row = np.minimum.accumulate(row - columns, axis=1) + columns
    return row.min(axis=1)


def link_score(before, run):
    """Return the negated gap cost of chaining two runs, or None if they are out of order."""
    if before.source_end - SEED_WORDS >= run.source_start:
        return None
    return -GAP_COST * (run.start - before.end + run.source_start - before.source_end)


def assert_complete_and_valid_alignments(rows, words_by_doc):
    """Assert that the rows are valid alignments covering every repeat of an earlier 50-word window."""
    first_occurrences, repeated = {}, set()
    for doc_id, doc_words in sorted(words_by_doc.items()):
        for start in range(len(doc_words) - 49):
            first = first_occurrences.setdefault(
                hash(tuple(doc_words[start : start + 50])), (doc_id, start)
            )
            if first <= (doc_id, start - 50):
                repeated.update((doc_id, pos) for pos in range(start, start + 50))

    covered = {(row.doc_id, pos) for row in rows for pos in range(row.start, row.end)}
    assert repeated and not repeated - covered
    for row in rows:
        source = words_by_doc[row.source_doc_id][row.source_start : row.source_end]
        assert (row.source_doc_id, row.source_start) <= (row.doc_id, row.start - 50)
        assert (row.source_doc_id, row.source_end) <= (row.doc_id, row.end - 50)
        assert row.identity >= 0.8 - 1e-9
        assert (
            edit_distance(words_by_doc[row.doc_id][row.start : row.end], source)
            <= row.edits
        )


@given(
    st.lists(st.integers(0, 2), max_size=14), st.lists(st.integers(0, 2), max_size=14)
)
def test_edit_distance_matches_reference(left, right):
    assert edit_distance(left, right) == reference_edit_distance(left, right)


@pytest.mark.parametrize("seed", range(30))
def test_first_chain_is_optimal_and_each_run_is_in_one_chain(seed):
    rng = random.Random(seed)
    starts = sorted(rng.sample(range(150), rng.randint(1, 40)))
    runs = merge_seeds(
        [(pos, max(0, pos + rng.randint(-9, 9))) for pos in starts], SEED_WORDS
    )
    scores = []
    for run in runs:
        links = [
            (score, link_score(prev_run, run)) for score, prev_run in zip(scores, runs)
        ]
        scores.append(
            run.length
            + max(
                [0, *(s + gap_score for s, gap_score in links if gap_score is not None)]
            )
        )

    chains = list(find_best_chains(runs, SEED_WORDS, GAP_COST))
    first_score = sum(run.length for run in chains[0]) + sum(
        map(link_score, chains[0], chains[0][1:])
    )
    assert first_score == max(scores)
    assert sorted(run for chain in chains for run in chain) == runs


def test_chain_splits_when_identity_drops_below_threshold():
    target = [*range(8), *range(100, 120), *range(8, 16)]
    source = [*range(8), -1, *range(8, 16)]
    alignments = list(align(target, source, [Run(0, 0, 8), Run(28, 9, 8)], 0.8))
    assert alignments == [(0, 8, 0, 8, 0), (28, 36, 9, 17, 0)]


def test_long_match_just_below_identity_threshold_aligns_in_linear_time():
    source = np.arange(6000)
    target = np.where(source % 8 < 6, source, -1)
    chain = [Run(pos, pos, 6) for pos in range(0, 6000, 8)]
    start_time = time.process_time()
    alignments = list(align(memoryview(target), memoryview(source), chain, 0.8, 50))
    assert (
        max(a.end - a.start for a in alignments) < 50
        and time.process_time() - start_time < 20
    )
