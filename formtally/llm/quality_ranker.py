"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile threshold.

A document's *strength* is a linear function of its ``text_features``. The log-odds that one
document is preferred to another equal the difference of their strengths. The weights are therefore
fitted by logistic regression, without an intercept, on the feature differences of preference pairs.

The model is trained on a bounded sample. The quantile is computed over all documents.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, floor, struct, xxhash64

from formtally.llm.batches import map_values
from formtally.llm.corpus import text_or_empty
from formtally.llm.scratch import store
from formtally.llm.text_features import FEATURES, text_features

MAX_EXAMPLES = 40_000
PAIRS_PER_EXAMPLE = 2

# The score of a document that lies exactly at the quantile.
ACCEPT_THRESHOLD = 0.3

# Strengths are clipped and binned for the quantile, keeping the histogram under 8,000 rows.
MAX_STRENGTH = 30.0
BINS_PER_UNIT = 128

_RIDGE_PENALTY = 1.0
_MIN_SPREAD = 0.02


@dataclass(frozen=True)
class Ranker:
    """Linear quality model. ``offset`` calibrates strength to the log-odds of a good document."""

    weights: np.ndarray
    offset: float

    @classmethod
    def from_preferences(
        cls, pairs: DataFrame, max_pairs: int = MAX_EXAMPLES
    ) -> "Ranker":
        """Train on up to ``max_pairs`` rows with ``better`` and ``worse`` text columns."""
        texts = pairs.select(text_or_empty("better"), text_or_empty("worse"))
        sample = _sample_by_hash(texts, ["better", "worse"], max_pairs)
        features = sample.repartition("better", "worse").select(
            *map(_extract_features, texts.columns)
        )
        better, worse = map(_to_feature_matrix, features.toArrow().columns)
        is_good = np.repeat([True, False], len(better))
        return cls._fit(np.concatenate([better, worse]), is_good, better - worse)

    @classmethod
    def from_labels(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "Ranker":
        """Train on up to ``max_examples`` documents with a ``quality`` label of 0 or 1.

        Each example is paired with a few from the other class rather than all of them. A document
        with both labels counts as bad, and rows are deduplicated by id. If either class is missing,
        there are no preferences to learn and all documents get the same strength.
        """
        labelled = (
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(expr("min(quality) = 1 AS good"))
            .join(docs.select("doc_id").distinct(), "doc_id")
        )
        sample = _sample_by_hash(store(labelled), ["doc_id"], max_examples)
        examples = (
            docs.select("doc_id", text_or_empty())
            .join(broadcast(sample), "doc_id")
            .select("doc_id", "good", _extract_features("text"))
            .groupBy("doc_id", "good")
            .agg(F.max("text").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = _to_feature_matrix(examples["features"])
        is_good = examples["good"].to_numpy()
        better, worse = _sample_pairs(is_good)
        return cls._fit(features, is_good, features[better] - features[worse])

    @classmethod
    def _fit(
        cls, features: np.ndarray, is_good: np.ndarray, differences: np.ndarray
    ) -> "Ranker":
        if not len(differences):
            return cls(np.zeros(len(FEATURES)), MAX_STRENGTH)
        std = np.maximum(features.std(axis=0), _MIN_SPREAD)
        weights = (
            _fit_logistic(differences / std, np.ones(len(differences)), _RIDGE_PENALTY)
            / std
        )
        # Pairs only determine strength differences. Calibrate with Platt scaling (Platt, 1999).
        targets = np.where(
            is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
        )
        strengths = features @ weights
        inputs = np.stack([strengths - strengths.mean(), np.ones(len(is_good))], axis=1)
        scale, offset = _fit_logistic(inputs, targets, 1e-3)
        return cls(scale * weights, float(offset - scale * strengths.mean()))

    def strength(self) -> Column:
        """Return a column with the strength of each row's full ``text``."""
        weights, offset = self.weights, self.offset

        def compute_strength(text: str) -> float:
            return min(
                max(float(text_features(text) @ weights) + offset, -MAX_STRENGTH),
                MAX_STRENGTH,
            )

        return map_values(compute_strength, "double", text_or_empty()).alias("strength")


def score_quality(
    docs: DataFrame, ranker: Ranker, reject_fraction: float | None = None
) -> DataFrame:
    """Return ``doc_id, strength, score, accepted`` for every row, including null and empty texts.

    The bottom ``reject_fraction`` of rows by strength are rejected; this defaults to the fraction
    the ranker expects to be bad. Rows tied at the quantile are all accepted. ``score`` increases
    with strength from 0 to 1 and equals ``ACCEPT_THRESHOLD`` at the quantile.
    """
    strengths = store(docs.select("doc_id", ranker.strength()))
    score = _score(col("strength"), _quantile(strengths, reject_fraction))
    return strengths.withColumns(
        {"score": score, "accepted": score >= ACCEPT_THRESHOLD}
    )


def keep_accepted(
    docs: DataFrame, ranker: Ranker, reject_fraction: float | None = None
) -> DataFrame:
    """Return the rows that ``score_quality`` accepts, with all their columns.

    Rows are materialized with their strengths, so each text is scored once and never shuffled.
    """
    scored = store(docs.select(struct("*").alias("row"), ranker.strength()))
    score = _score(col("strength"), _quantile(scored, reject_fraction))
    return scored.filter(score >= ACCEPT_THRESHOLD).select("row.*")


def _sample_by_hash(df: DataFrame, columns: list[str], max_rows: int) -> DataFrame:
    """Take the ``max_rows`` lowest-hash rows. Only about twice as many reach the final task."""
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    row_hash = xxhash64(*columns)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash, *columns)
        .limit(max_rows)
    )


def _quantile(strengths: DataFrame, fraction: float | None) -> float:
    """Return a strength threshold that separates the bottom ``fraction`` of rows from the rest."""
    histogram = (
        strengths.groupBy(floor(col("strength") * BINS_PER_UNIT)).count().collect()
    )
    bins, counts = np.array(sorted(histogram)).reshape(-1, 2).T
    edges = bins / BINS_PER_UNIT
    n_to_reject = (
        counts @ _sigmoid(-edges) if fraction is None else fraction * counts.sum()
    )
    rejected_bins = np.searchsorted(np.cumsum(counts), round(n_to_reject), side="right")
    if rejected_bins == 0:
        return float(edges.min(initial=0)) - 1
    if rejected_bins == len(bins):
        return MAX_STRENGTH + 1
    return (
        float(edges[rejected_bins - 1] + 1 / BINS_PER_UNIT + edges[rejected_bins]) / 2
    )


def _score(strength: Column, threshold: float) -> Column:
    return 1 / (1 + exp(threshold + math.log(1 / ACCEPT_THRESHOLD - 1) - strength))


def _sample_pairs(is_good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sample (good, bad) index pairs, using the examples in each class about equally often."""
    class_indices = np.flatnonzero(is_good), np.flatnonzero(~is_good)
    n_pairs = PAIRS_PER_EXAMPLE * len(is_good) if all(map(len, class_indices)) else 0
    rng = np.random.default_rng(0)
    better, worse = (
        rng.permutation(np.resize(indices, n_pairs)) for indices in class_indices
    )
    return better, worse


def _fit_logistic(inputs: np.ndarray, targets: np.ndarray, ridge: float) -> np.ndarray:
    """Minimize the L2-regularized logistic loss using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        margins = inputs @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + ridge * weights @ weights / 2

    weights = np.zeros(inputs.shape[1])
    while True:
        probs = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (probs - targets) + ridge * weights
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        prev_loss = loss(weights)
        while (new_loss := loss(weights - step)) > prev_loss:
            step /= 2
        weights -= step
        if prev_loss - new_loss < 1e-9:
            return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _extract_features(column: str) -> Column:
    return map_values(text_features, "array<double>", column).alias(column)


def _to_feature_matrix(column) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
