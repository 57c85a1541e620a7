"""Test the interpolated n-gram model against an in-memory reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from formtally.llm import language_model
from formtally.llm.batches import join_varints, split_varints
from formtally.llm.language_model import COUNT_BUCKETS, score_documents
from formtally.llm.ngram_counts import (
    Block,
    Network,
    Role,
    count_ngrams,
    build_token_blocks,
)
from formtally.llm.queries import language_model_scores
from formtally.llm.scratch import Scratch
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    assign_fold,
    generate_edge_case_corpus,
    run_duckdb_sql,
    read_document_texts,
    words,
    write_corpus,
)
from tests.tables import assert_same_rows

NGRAM_ORDER = 3


def generate_markov_texts(count):
    """Generate texts from a Markov chain in which each word has a few likely successors."""
    rng = random.Random(1)
    vocabulary = words(rng, 60)
    successors = {word: rng.sample(vocabulary, 3) for word in vocabulary}
    texts = []
    for _ in range(count):
        tokens = [rng.choice(vocabulary)]
        while rng.random() > 0.03:
            tokens.append(
                rng.choice(successors[tokens[-1]] if rng.random() < 0.8 else vocabulary)
            )
        texts.append(" ".join(tokens))
    return texts


def ngrams(text):
    tokens = (
        [None] * (NGRAM_ORDER - 1) + (text or "").encode().lower().split() + ["end"]
    )
    return [
        tuple(tokens[end - NGRAM_ORDER : end])
        for end in range(NGRAM_ORDER, len(tokens) + 1)
    ]


class ReferenceNgramModel:
    def __init__(self, texts):
        self.grams = Counter(
            g[-n:] for t in texts for g in ngrams(t) for n in range(1, NGRAM_ORDER + 1)
        )
        self.contexts = Counter(gram[:-1] for gram in self.grams.elements())
        self.vocabulary = sum(len(gram) == 1 for gram in self.grams)

    def events(self, text, vocab_size):
        for gram in ngrams(text):
            bucket = 0
            estimates = [1 / (vocab_size + 1)] + [0] * NGRAM_ORDER
            for n in range(1, NGRAM_ORDER + 1):
                if context_count := self.contexts[gram[-n:-1]]:
                    bucket = n * COUNT_BUCKETS + context_count.bit_length() - 1
                    estimates[n] = self.grams[gram[-n:]] / context_count
            yield bucket, estimates


@pytest.fixture(scope="module")
def fitted(spark):
    texts = [*generate_markov_texts(400), *generate_edge_case_corpus(count=3)]
    docs_df = documents(spark, texts)
    result = score_documents(
        docs_df, expr("doc_id % 5 = 0"), delete_one_in=3, tokens_per_shard=2000
    )
    validation_ids = {
        row.doc_id for row in docs_df.filter("pmod(xxhash64(doc_id), 3) = 0").collect()
    }
    return texts, result, validation_ids


@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)), min_size=1))
def test_varint_encoding_round_trips(rows):
    counts = np.array([count for row in rows for count in row], np.int64)
    packed = split_varints(counts, np.cumsum([0, *map(len, rows)]))
    assert [join_varints(packed[i : i + 1]).tolist() for i in range(len(rows))] == rows


def test_scores_match_interpolated_reference_estimates(fitted):
    texts, result, _ = fitted
    reference = ReferenceNgramModel(
        text for doc_id, text in enumerate(texts) if doc_id % 5
    )
    for doc_id, row in index_by_doc_id(result.scores).items():
        events = reference.events(texts[doc_id], reference.vocabulary)
        expected = sum(
            math.log10(result.weights[bucket] @ estimates)
            for bucket, estimates in events
        )
        assert row.score == pytest.approx(expected, rel=1e-9)


def test_multi_hop_counting_preserves_scores(spark, fitted):
    texts, baseline, _ = fitted
    options = {"delete_one_in": 3, "tokens_per_shard": 2000, "most_fan_out": 5}
    multi_hop = score_documents(
        documents(spark, texts), expr("doc_id % 5 = 0"), **options
    )
    expected, actual = (
        np.array(sorted(result.scores.collect()), float)
        for result in (baseline, multi_hop)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


@given(st.integers(0, 10**9), st.integers(1, 10**9), st.integers(2, 2000))
def test_network_reaches_every_shard_within_fan_out_limit(
    num_blocks, num_shards, max_fan_out
):
    network = Network.connecting(num_blocks, num_shards, max_fan_out)
    assert max(network.fan_out, network.fan_in) <= max_fan_out
    assert (
        network.fan_out**network.hops >= num_shards
        and network.fan_in**network.hops >= num_blocks
    )


def test_blocks_receive_complete_counts_with_bounded_fan_in(spark):
    texts = generate_markov_texts(300)
    docs_df = documents(spark, texts).selectExpr(
        "doc_id", "int(doc_id % 3) AS role", "text"
    )
    reference = ReferenceNgramModel(
        text for doc_id, text in enumerate(texts) if doc_id % 3 != Role.UNSEEN
    )
    with Scratch() as scratch:
        blocks_df = scratch.store(build_token_blocks(docs_df))
        network = Network.connecting(blocks_df.count(), shards=60, most_fan_out=4)
        counts = count_ngrams(blocks_df, NGRAM_ORDER, network, scratch).toArrow()
        block_rows = blocks_df.toArrow()
    assert network.hops == 3
    assert sum(counts["kinds"].to_pylist()) == sum(
        len(gram) == NGRAM_ORDER for gram in reference.grams
    )
    for block in (Block(block_rows.slice(i, 1)) for i in range(len(block_rows))):
        block_counts = counts.filter(counts["block"].to_numpy() == block.number)
        grams = [
            gram
            for doc_id in block.doc_ids.to_pylist()
            for gram in ngrams(texts[doc_id])
        ]
        assert len(block_counts) <= 4
        assert block.counts(block_counts, NGRAM_ORDER, "trained").tolist() == [
            reference.grams[g] for g in grams
        ]


def test_weights_sum_to_one_and_exclude_unseen_contexts(fitted):
    weights = fitted[1].weights
    np.testing.assert_allclose(weights.sum(axis=1), 1)
    for max_order in range(NGRAM_ORDER + 1):
        order_weights = weights[
            max_order * COUNT_BUCKETS : (max_order + 1) * COUNT_BUCKETS
        ]
        assert (
            order_weights[:, : max_order + 1].all()
            and not order_weights[:, max_order + 1 :].any()
        )


def test_weights_maximise_validation_likelihood(fitted):
    texts, result, validation_ids = fitted
    training_ids = [doc_id for doc_id in range(len(texts)) if doc_id % 5]
    vocab_size = ReferenceNgramModel(
        texts[doc_id] for doc_id in training_ids
    ).vocabulary
    reference = ReferenceNgramModel(
        texts[doc_id] for doc_id in training_ids if doc_id not in validation_ids
    )
    events = [
        e
        for i in training_ids
        if i in validation_ids
        for e in reference.events(texts[i], vocab_size)
    ]
    buckets, estimates = map(np.array, zip(*events))

    em_weights = np.ones_like(result.weights)
    for _ in range(500):
        joint_probs = em_weights[buckets] * estimates
        em_weights = np.full_like(em_weights, 1e-12)
        np.add.at(
            em_weights, buckets, joint_probs / joint_probs.sum(axis=1, keepdims=True)
        )
        em_weights /= em_weights.sum(axis=1, keepdims=True)
    weighted_estimates = np.stack([result.weights, em_weights])[:, buckets] * estimates
    log_likelihood, max_log_likelihood = np.log(weighted_estimates.sum(axis=2)).mean(
        axis=1
    )
    assert max_log_likelihood - 0.02 < log_likelihood <= max_log_likelihood


def test_fit_reports_non_convergence_at_iteration_limit(spark, fitted, monkeypatch):
    texts, result, _ = fitted
    monkeypatch.setattr(language_model, "MOST_PASSES", 0)
    assert (
        result.converged
        and not score_documents(documents(spark, texts), lit(False)).converged
    )


def test_interpolation_outperforms_unigram_on_held_out_documents(fitted):
    held_out_df = fitted[1].scores.filter("held_out AND doc_id < 400")
    interpolated_score, unigram_score = held_out_df.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert interpolated_score > 0.7 * unigram_score


def test_scores_are_zero_without_training_documents(spark):
    scores_df = score_documents(documents(spark, ["a b", None]), lit(True)).scores
    assert sorted(map(tuple, scores_df.collect())) == [
        (0, True, 3, 0, 0, 0, 0, 1),
        (1, True, 1, 0, 0, 0, 0, 1),
    ]


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_report_matches_reference_sql(spark, medium_tables, tmp_path, tables):
    data_dir = (
        medium_tables
        if tables == "sample"
        else write_corpus(tmp_path, generate_edge_case_corpus())
    )
    doc_ids = list(read_document_texts(data_dir))
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [assign_fold(doc_id, 7) == 2 for doc_id in doc_ids],
        }
    )
    expected = run_duckdb_sql("add_one_unigram_scores", data_dir, folds=folds)
    report_df = language_model_scores(spark, data_dir)
    assert_same_rows(report_df.select(expected.column_names).toArrow(), expected)
    if tables == "sample":
        assert (
            report_df.filter("held_out")
            .selectExpr("sum(score) > sum(base_score)")
            .first()[0]
        )
