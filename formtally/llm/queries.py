"""Report queries that run each corpus operator on a folder of tables with production settings.

The folder contains ``documents``, ``pages``, ``labels`` and ``benchmark`` as ``<table>.parquet``.
For operators that return texts, spans or ids, the report contains their counts and SHA-256 digests,
which are small enough to store and compare between runs.
"""

import hashlib
import os
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from formtally.llm.bpe import encode_documents, load_vocabulary
from formtally.llm.bpe_vocabulary import Vocabulary
from formtally.llm.corpus import assign_fold, read_corpus, read_table
from formtally.llm.decontamination import find_contamination
from formtally.llm.exact_substrings import remove_duplicate_substrings
from formtally.llm.language_model import score_documents
from formtally.llm.lexical_search import rank_documents
from formtally.llm.line_rules import RULES, clean_documents
from formtally.llm.main_text import extract_main_text, fit_weights, label_by_markup
from formtally.llm.personal_data import PLAIN_KINDS, find_personal_data
from formtally.llm.quality_ranker import Ranker, score_quality
from formtally.llm.secret_scan import PATTERNS, find_secrets
from formtally.llm.simhash import near_duplicate_groups

TOKENIZER_FILE = "byte_bpe_50k.json"

_SPAN_TOTAL = "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's probability under a trigram model trained on six of seven folds."""
    return score_documents(
        read_corpus(spark, sf_dir), held_out=assign_fold(7) == 2
    ).scores


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages whose markup identifies it."""
    pages = read_corpus(spark, sf_dir, "pages")
    return extract_main_text(pages, fit_weights(label_by_markup(pages))).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and report what is removed and kept per document."""
    return remove_duplicate_substrings(read_corpus(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        f"{_SPAN_TOTAL} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "shares_passage",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality and flag the 20% held out from training."""
    docs = read_corpus(spark, sf_dir)
    return score_quality(docs, train_quality_ranker(spark, docs, sf_dir)).select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return find_contamination(read_corpus(spark, sf_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        f"{_SPAN_TOTAL} AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    vocabulary = load_production_vocabulary(spark, tokenizer)
    encoded = encode_documents(
        read_corpus(spark, sf_dir),
        vocabulary,
        ids_sha256=_hash_token_ids,
        text=vocabulary.decode,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of plaintext findings, and all spans."""
    findings = find_secrets(read_corpus(spark, sf_dir))
    return _summarize_findings(findings, PATTERNS, is_plain="size(f.encodings) = 0")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    return near_duplicate_groups(read_corpus(spark, sf_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def line_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's metrics, whether it is kept, and how many lines each rule removes."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    line_cols = "n_lines", *(f"n_{rule}" for rule in RULES), "lost_share"
    return clean_documents(read_corpus(spark, sf_dir)).select(
        "doc_id", *metric_cols, "base_failed", "kept", *line_cols
    )


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_corpus(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def personal_data_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of ``PLAIN_KINDS`` findings, and all spans."""
    findings = find_personal_data(read_corpus(spark, sf_dir))
    report = _summarize_findings(
        findings, PLAIN_KINDS, is_plain=f"f.kind IN {PLAIN_KINDS}"
    )
    return report.withColumn("has_personal_data", col("spans") != "")


def train_quality_ranker(spark: SparkSession, docs: DataFrame, sf_dir: str) -> Ranker:
    """Train a ranker on ``docs`` using the labels in ``sf_dir``, with 20% held out."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_quality_holdout())
    return Ranker.from_labels(docs, labels)


def load_production_vocabulary(
    spark: SparkSession, tokenizer: str | None = None
) -> Vocabulary:
    """Load the tokenizer file, defaulting to ``TOKENIZER_FILE`` in the local ``$TOKENIZER_DIR``."""
    path = (
        tokenizer
        or f"file:{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).absolute()}"
    )
    return load_vocabulary(spark, path)


def _is_quality_holdout() -> Column:
    return assign_fold(5).eqNullSafe(0)


def _summarize_findings(
    findings: DataFrame, kinds: Iterable[str], is_plain: str
) -> DataFrame:
    """Return per-kind counts and a digest of findings ``f`` matching ``is_plain``, and all spans."""
    count_exprs = (
        f"bigint(size(filter(plain, f -> f.kind = '{k}'))) AS n_{k}" for k in kinds
    )
    spans_expr = "array_join(transform({}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')".format
    return findings.selectExpr(
        "*", f"filter(findings, f -> {is_plain}) AS plain"
    ).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({spans_expr('plain')}, 256) AS base_sha256",
        f"{spans_expr('findings')} AS spans",
    )


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    ids = lists.flatten().to_numpy().astype("<u4")
    bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    digests = [
        hashlib.sha256(ids[start:end]).hexdigest() for start, end in pairwise(bounds)
    ]
    return pa.array(digests, pa.string())
