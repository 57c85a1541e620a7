"""Tests for periodic run detection against a brute-force reference implementation."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from formtally.llm import suffix_classes
from formtally.llm.periodic_runs import find_periodic_runs, with_longest_run
from formtally.llm.suffix_classes import OrderedPositions, find_maximal_runs
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    generate_edge_case_corpus,
    get_executed_plan,
    words,
)


def reference_find_runs(tokens, min_length=12):
    """Return ``(start, period, length)`` for every run, using the smallest period of each span."""
    periods = {}
    for period in range(1, len(tokens) // 2 + 1):
        start = 0
        for end in range(period, len(tokens) + 1):
            if end == len(tokens) or tokens[end] != tokens[end - period]:
                if end - start >= max(min_length, 2 * period):
                    periods.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(
        (start, period, length) for (start, length), period in periods.items()
    )


def reference_collapse_runs(tokens, runs):
    dropped_positions = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    return [token for i, token in enumerate(tokens) if i not in dropped_positions]


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(2, 13))
def test_runs_match_reference(tokens, min_length):
    assert find_maximal_runs(np.array(tokens), min_length) == reference_find_runs(
        tokens, min_length
    )


@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 1), max_size=7), st.integers(1, 9)),
        max_size=5,
    )
)
def test_nested_and_overlapping_runs_match_reference(phrases):
    tokens = [token for phrase, repeats in phrases for token in phrase * repeats] * 2
    assert find_maximal_runs(np.array(tokens), 12) == reference_find_runs(tokens)


def test_dense_runs_match_reference_with_small_chunks(monkeypatch):
    monkeypatch.setattr(suffix_classes, "CHUNK_POSITIONS", 4)
    tokens = fibonacci_word(700)
    assert find_maximal_runs(np.array(tokens), 2) == reference_find_runs(tokens, 2)


def test_ordered_positions_add_returns_predecessor_and_successor():
    first, *remaining = random.Random(1).sample(range(10_000), 3000)
    positions = OrderedPositions(first)
    inserted = [first]
    for position in remaining:
        predecessor = max(
            (other for other in inserted if other < position), default=-np.inf
        )
        successor = min(
            (other for other in inserted if other > position), default=np.inf
        )
        assert positions.add(position) == (predecessor, successor)
        inserted.append(position)
    assert list(positions) == sorted(inserted)


def test_long_single_token_runs_avoid_quadratic_time():
    half = [0] * 150_000
    assert find_maximal_runs(np.array([*half, 1, *half]), 12) == [
        (0, 1, 150_000),
        (150_001, 1, 150_000),
    ]


def test_document_runs_match_reference_and_do_not_cross_documents(spark):
    rng = random.Random(1)
    periodic_docs = [
        words(rng, 5) + words(rng, period) * 3 + words(rng, 2)
        for period in range(1, 20)
    ]
    texts = [
        *generate_edge_case_corpus(),
        *map(" ".join, periodic_docs),
        "a " * 11,
        "a " * 11,
        "a A " * 6,
        "a\n\t" * 12,
    ]
    result = find_periodic_runs(documents(spark, texts))
    assert get_executed_plan(result).count("Exchange") == 1
    rows = index_by_doc_id(result)
    for doc_id, text in enumerate(texts):
        tokens = [word.decode() for word in (text or "").encode().split()]
        expected_runs, row = reference_find_runs(tokens), rows[doc_id]
        collapsed_tokens = reference_collapse_runs(tokens, expected_runs)
        assert [
            (run.start, run.period, run.length) for run in row.runs
        ] == expected_runs
        assert (row.n_words, row.n_dropped) == (
            len(tokens),
            len(tokens) - len(collapsed_tokens),
        )
        assert row.collapsed == " ".join(collapsed_tokens)


def test_longest_run_prefers_earliest_on_ties_and_is_null_without_runs(spark):
    texts = [
        "x " + "a b " * 6 + "a y " + "c " * 13,
        "z " * 12 + "a b c " * 4 + "a",
        "none",
        None,
    ]
    result = with_longest_run(find_periodic_runs(documents(spark, texts)))
    assert sorted(row[:1] + row[-4:] for row in result.collect()) == [
        (0, 1, 13, 2, 6500),
        (1, 12, 13, 3, 4333),
        *((doc_id, None, None, None, None) for doc_id in (2, 3)),
    ]


def test_rejects_min_words_below_two(spark):
    with pytest.raises(ValueError, match="two words"):
        find_periodic_runs(documents(spark, ["a"]), min_words=1)
