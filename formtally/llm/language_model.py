"""Score documents with an n-gram language model smoothed by deleted interpolation.

A token's probability is a weighted mean of a uniform estimate and the maximum-likelihood estimates
of each order (Jelinek and Mercer, 1980). The weights depend on the token's *bucket*, defined by its
longest context seen in training and the log2 of that context's count. Orders with an unseen context
get zero weight, so the probabilities for any context sum to one.

To fit the weights, some training documents are deleted from the counts, and their likelihood under
the retained counts is maximised by expectation-maximisation (EM). Scoring uses all the counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from formtally.llm.batches import join_binary, map_batches
from formtally.llm.corpus import text_or_empty
from formtally.llm.ngram_counts import (
    TOKENS_PER_SHARD,
    Block,
    Network,
    Role,
    count_ngrams,
    build_token_blocks,
)
from formtally.llm.routing import FAN_OUT
from formtally.llm.scratch import Scratch, store

COUNT_BUCKETS = 64

# Pseudocount per estimate and bucket, which keeps every usable weight above zero.
PRIOR_TOKENS = 0.25

# Each batch first runs EM locally to warm-start the corpus-wide passes.
WARMUP_STEPS = 20
MOST_PASSES = 30
MIN_GAIN_PER_TOKEN = 1e-4


@dataclass(frozen=True)
class Estimator:
    """Maximum-likelihood estimator for one count ``column`` and its token and text totals."""

    order: int
    column: str
    tokens: int
    texts: int
    vocabulary: int

    def counts(self, block: Block, ngram_counts: pa.Table) -> list[np.ndarray]:
        """Return, for each order, the count of the n-gram ending at each token."""
        return [
            block.counts(ngram_counts, n, self.column) for n in range(1, self.order + 1)
        ]

    def estimates(
        self, block: Block, counts: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and row of estimates: uniform, then by ascending order."""
        n_tokens = len(counts[0])
        estimates = np.full((n_tokens, self.order + 1), 1 / (self.vocabulary + 1))
        buckets = np.zeros(n_tokens, np.int16)
        context_counts = np.full(n_tokens, self.tokens)
        for n, count in enumerate(counts, start=1):
            estimates[:, n] = count / np.maximum(context_counts, 1)
            seen = context_counts > 0
            buckets[seen] = n * COUNT_BUCKETS + np.frexp(context_counts[seen])[1] - 1
            context_counts = block.previous(count, self.texts)
        return buckets, estimates


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores and the interpolation ``weights`` for each bucket.

    ``scores`` has columns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under add-one unigrams), and the
    interpolated model's ``score`` (log10 probability) and ``perplexity``. ``converged`` is false if
    the likelihood was still improving after ``MOST_PASSES``.
    """

    scores: DataFrame
    weights: np.ndarray
    converged: bool


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    delete_one_in: int = 10,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    most_fan_out: int = FAN_OUT,
) -> ScoredCorpus:
    """Train on the documents where ``held_out`` is not true, then score every document.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token; a null
    or empty text has only that token. Every row is scored, and duplicates are counted each time.
    With no training documents, every token maps to the unknown token and all scores are 0.
    ``tokens_per_shard`` limits the data held by one task, and ``most_fan_out`` limits the rows
    shuffled per block of documents. Neither affects the counts.
    """
    role = (
        when(held_out, Role.UNSEEN.value)
        .when(pmod(xxhash64("doc_id"), lit(delete_one_in)) == 0, Role.DELETED.value)
        .otherwise(Role.RETAINED.value)
    )
    texts = docs.select("doc_id", role.alias("role"), text_or_empty())
    with Scratch() as scratch:
        blocks = scratch.store(build_token_blocks(texts))
        sizes = _sizes_by_role(blocks)
        n_shards = int(sizes[:, 0].sum()) // tokens_per_shard + 1
        network = Network.connecting(blocks.count(), n_shards, most_fan_out)
        counts_by_order = [
            count_ngrams(blocks, n, network, scratch) for n in range(order, 0, -1)
        ]
        ngram_counts = reduce(DataFrame.unionByName, counts_by_order)
        vocab_size = counts_by_order[-1].agg(F.sum("kinds")).first()[0] or 0

        retained_estimator = Estimator(
            order, "retained", *sizes[Role.RETAINED], vocab_size
        )
        events = scratch.store(
            _build_deleted_token_events(blocks, ngram_counts, retained_estimator)
        )
        weights, converged = _learn_weights(events, order)
        scratch.discard(events)

        train_sizes = sizes[Role.RETAINED] + sizes[Role.DELETED]
        full_estimator = Estimator(order, "trained", *train_sizes, vocab_size)
        scores = store(_score_blocks(blocks, ngram_counts, full_estimator, weights))
    perplexity = expr("power(10, -score / n_tokens)")
    return ScoredCorpus(scores.withColumn("perplexity", perplexity), weights, converged)


def _sizes_by_role(blocks: DataFrame) -> np.ndarray:
    """Return the token and text counts, with one row per role."""
    sizes = np.zeros((len(Role), 2), np.int64)
    totals = blocks.groupBy("role").agg(F.sum("n_tokens"), F.sum(F.size("lengths")))
    for role, *size in totals.collect():
        sizes[role] = size
    return sizes


def _build_deleted_token_events(
    blocks: DataFrame, ngram_counts: DataFrame, estimator: Estimator
) -> DataFrame:
    """Compute ``buckets`` and ``estimates`` for tokens in the deleted split, one row per block."""

    def estimate_block(block_row: pa.Table, block_counts: pa.Table) -> pa.Table:
        block = Block(block_row)
        buckets, estimates = estimator.estimates(
            block, estimator.counts(block, block_counts)
        )
        return pa.table(
            {
                "buckets": [buckets.tobytes()],
                "estimates": [estimates.astype(np.float32).tobytes()],
            }
        )

    is_deleted = col("role") == Role.DELETED.value
    return _cogroup_with_counts(
        blocks.filter(is_deleted), ngram_counts.filter(is_deleted), estimator
    ).applyInArrow(estimate_block, "buckets binary, estimates binary")


def _learn_weights(events: DataFrame, order: int) -> tuple[np.ndarray, bool]:
    """Run EM and return ``weights, converged``. Each pass collects at most one row per weight."""
    shape = ((order + 1) * COUNT_BUCKETS, order + 1)
    weights = _maximisation_step(np.zeros(shape))
    log_likelihood = -np.inf
    for steps in [WARMUP_STEPS, *[1] * MOST_PASSES]:
        batch_stats = map_batches(
            events,
            partial(_expectation_step, weights, steps),
            "cell long, tokens double, likelihood double",
        )
        cell_totals = (
            batch_stats.groupBy("cell")
            .agg(F.sum("tokens"), F.sum("likelihood"))
            .collect()
        )
        if not cell_totals:
            return weights, True
        cell_idx, token_counts, log_likelihoods = zip(*sorted(cell_totals))
        expected_counts = np.zeros(shape)
        expected_counts.flat[list(cell_idx)] = token_counts
        weights = _maximisation_step(expected_counts)
        prev_log_likelihood = log_likelihood
        log_likelihood = sum(log_likelihoods) / sum(token_counts)
        if log_likelihood - prev_log_likelihood < MIN_GAIN_PER_TOKEN:
            return weights, True
    return weights, False


def _expectation_step(
    weights: np.ndarray, steps: int, batch: pa.RecordBatch
) -> Iterator[list]:
    """Compute the batch's expected token counts for each bucket and estimate."""
    buckets = join_binary(batch["buckets"], np.int16)[0].astype(np.intp)
    estimates = (
        join_binary(batch["estimates"], np.float32)[0]
        .reshape(len(buckets), -1)
        .T.copy()
    )
    log_likelihood = np.log((weights.T[:, buckets] * estimates).sum(axis=0)).sum()
    for _ in range(steps):
        posteriors = weights.T.take(buckets, axis=1) * estimates
        posteriors /= posteriors.sum(axis=0)
        expected_counts = np.stack(
            [np.bincount(buckets, posterior, len(weights)) for posterior in posteriors],
            axis=1,
        )
        weights = _maximisation_step(expected_counts)
    cell_idx = np.flatnonzero(expected_counts)
    yield [
        cell_idx,
        expected_counts.flat[cell_idx],
        np.full(len(cell_idx), log_likelihood / len(cell_idx)),
    ]


def _maximisation_step(expected_counts: np.ndarray) -> np.ndarray:
    """Smooth and normalize the expected counts into weights over each bucket's usable orders."""
    max_seen_order = np.arange(len(expected_counts)) // COUNT_BUCKETS
    is_usable = np.arange(expected_counts.shape[1]) <= max_seen_order[:, None]
    smoothed_counts = (expected_counts + PRIOR_TOKENS) * is_usable
    return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)


def _score_blocks(
    blocks: DataFrame,
    ngram_counts: DataFrame,
    estimator: Estimator,
    weights: np.ndarray,
) -> DataFrame:
    def score_block(block_row: pa.Table, block_counts: pa.Table) -> pa.Table:
        block = Block(block_row)
        counts = estimator.counts(block, block_counts)
        buckets, estimates = estimator.estimates(block, counts)
        interpolated_probs = np.einsum("ij,ij->i", weights[buckets], estimates)
        add_one_probs = (counts[0] + 1) / (estimator.tokens + estimator.vocabulary + 1)
        sum_per_text = partial(np.add.reduceat, indices=block.starts)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": np.full(len(block.lengths), block.role == Role.UNSEEN),
                "n_tokens": block.lengths,
                "n_known": sum_per_text((counts[0] > 0).astype(np.int64)),
                "train_tokens": np.full(len(block.lengths), estimator.tokens),
                "base_score": sum_per_text(np.log10(add_one_probs)),
                "score": sum_per_text(np.log10(interpolated_probs)),
            }
        )

    return _cogroup_with_counts(blocks, ngram_counts, estimator).applyInArrow(
        score_block,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )


def _cogroup_with_counts(
    blocks: DataFrame, ngram_counts: DataFrame, estimator: Estimator
):
    projected_counts = ngram_counts.select("block", "order", "shard", estimator.column)
    return blocks.groupBy("block").cogroup(projected_counts.groupBy("block"))
