"""Test ranked search against brute-force scoring, plus posting blocks and their summaries."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from formtally.llm import lexical_search
from formtally.llm.lexical_search import TERM, Query, Shard, rank_documents, search
from formtally.llm.posting_blocks import SUMMARY_UNIT, Layout, build_index
from formtally.llm.queries import benchmark_search
from tests.llm.corpora import (
    to_arrow_table,
    documents,
    generate_edge_case_corpus,
    run_duckdb_sql,
    words,
)
from tests.llm.test_odd_tables import EDGE_CASE_ROWS, create_edge_case_documents
from tests.tables import assert_same_rows

NUM_TOPICS = 4


def reference_search(docs, queries, k=10):
    """Return the top-k hits per query by brute-force BM25; both inputs are ``(id, text)`` pairs."""

    def count_terms(text):
        return Counter(re.findall(TERM, (text or "").encode().lower().decode()))

    doc_terms = [
        (doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))
    ]
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    num_docs = len(doc_terms)
    total_terms = sum(terms.total() for _, terms in doc_terms)
    idf = {
        t: math.floor(1000 * math.log((num_docs + 1) / (n + 0.5)))
        for t, n in doc_freqs.items()
    }
    results = Counter()
    for item_id, text in queries:
        query_terms, hits = count_terms(text), []
        for doc_id, terms in doc_terms:
            length_norm = 25 + 75 * terms.total() * num_docs // total_terms
            score = sum(
                query_terms[term]
                * idf[term]
                * (10**9 * tf // (1000 * tf + 8 * length_norm))
                for term, tf in terms.items()
            )
            hits += [(doc_id, score)] if score else []
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results.update((item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))
    return results


def create_queries_df(spark, texts):
    return spark.createDataFrame(to_arrow_table(texts, "item_id"))


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def generate_topic_texts(seed, count, length):
    """Generate texts with one shared word and the rest drawn from a per-topic vocabulary."""
    rng = random.Random(seed)
    vocabularies = [[f"t{topic}w{n}" for n in range(40)] for topic in range(NUM_TOPICS)]
    topics = rng.choices(range(NUM_TOPICS), k=count)
    return [
        " ".join(["all", *rng.choices(vocabularies[topic], k=length)])
        for topic in topics
    ]


@pytest.fixture(scope="module")
def topical(spark):
    """Index topic texts in a single shard and return the texts and posting lists."""
    texts = generate_topic_texts(1, 800, 30)
    index = build_index(
        documents(spark, texts).coalesce(1), layout=Layout(block_documents=16)
    )
    return texts, index.lists.toArrow().sort_by("rank")


def test_report_matches_reference_sql(spark, medium_tables):
    actual = benchmark_search(spark, medium_tables).toArrow()
    assert actual.num_rows == 400
    assert_same_rows(actual, run_duckdb_sql("benchmark_search", medium_tables))


@pytest.mark.parametrize(
    "layout", [Layout(), Layout(20, 10**6, 3, 4096), Layout(500, 900, 2, 7)]
)
def test_reused_index_matches_reference_for_any_layout(cluster_like, layout):
    texts = [
        *generate_edge_case_corpus(),
        *generate_topic_texts(2, 300, 12),
        "İK_ΣΣ-two@WORDS",
    ]
    index = build_index(documents(cluster_like, texts), layout=layout)
    for k, queries in (3, generate_edge_case_corpus(count=5)), (
        10,
        generate_topic_texts(3, 30, 6),
    ):
        results_df = search(
            index, create_queries_df(cluster_like, queries), k, terms_per_batch=100
        )
        assert collect_row_counts(results_df) == reference_search(
            list(enumerate(texts)), enumerate(queries), k
        )


def test_duplicate_documents_break_ties_by_id_across_shards(spark):
    rng = random.Random(4)
    texts = [rng.choice(["a copy", " ".join(words(rng, 2)), "a"]) for _ in range(3000)]
    queries_df = create_queries_df(spark, ["copy a copy"])
    results_df = rank_documents(
        documents(spark, texts), queries_df, layout=Layout(shard_documents=50)
    )
    assert collect_row_counts(results_df) == reference_search(
        list(enumerate(texts)), [(0, "copy a copy")]
    )


@pytest.mark.parametrize("few_chars", [0, 10**8])
def test_handles_edge_case_rows_and_column_name_collisions_in_both_inputs(
    spark, monkeypatch, few_chars
):
    monkeypatch.setattr(lexical_search, "FEW_QUERY_CHARS", few_chars)
    docs_df = create_edge_case_documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "0 AS term", "0 AS rank", "0 AS query"
    )
    results_df = rank_documents(docs_df, docs_df.selectExpr("doc_id AS item_id", "*"))
    assert collect_row_counts(results_df) == reference_search(
        EDGE_CASE_ROWS, EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("texts", "asked"), [([], ["a"]), (["a"], []), ([None, "?"], ["a", None])]
)
def test_no_matches_returns_empty_result_with_expected_schema(spark, texts, asked):
    results_df = rank_documents(
        documents(spark, texts), create_queries_df(spark, asked)
    )
    assert (results_df.columns, results_df.collect()) == (
        ["item_id", "rank", "doc_id", "score"],
        [],
    )
    assert [dtype for _, dtype in results_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


def test_posting_blocks_group_similar_documents(topical):
    texts, posting_lists = topical
    shared_postings = posting_lists.to_pylist()[0]
    block_offsets = np.cumsum(np.frombuffer(shared_postings["blocks"], np.uint16))[:-1]
    blocks = np.split(
        np.frombuffer(shared_postings["members"], np.uint16), block_offsets
    )
    assert shared_postings["term"] == "all" and len(blocks) == 50
    assert all(
        len({texts[doc_index][:6] for doc_index in block}) == 1 for block in blocks
    )


def test_block_summary_is_elementwise_maximum(topical):
    texts, posting_lists = topical
    rows = posting_lists.to_pylist()
    vectors = np.zeros((len(texts), posting_lists.num_rows))
    doc_indices = [np.frombuffer(row["members"], np.uint16) for row in rows]
    for rank, row in enumerate(rows):
        vectors[doc_indices[rank], rank] = np.frombuffer(row["impacts"], np.int32)
    for rank, row in enumerate(rows):
        block_bounds = pairwise(
            [0, *np.cumsum(np.frombuffer(row["blocks"], np.uint16))]
        )
        maxima = np.array(
            [
                vectors[doc_indices[rank][a:b], : rank + 1].max(axis=0)
                for a, b in block_bounds
            ]
        )
        assert list(row["summaries"]) == np.ceil(maxima / SUMMARY_UNIT).ravel().tolist()


def test_summaries_prune_more_blocks_than_per_term_upper_bounds(topical):
    texts, posting_lists = topical
    # No document has terms from two topics, which per-term upper bounds alone cannot capture.
    terms = posting_lists["term"].to_pylist()
    term_ids = sorted(
        terms.index(f"t{topic}w{n}") for topic in range(NUM_TOPICS) for n in range(8)
    )
    query = Query(np.array(term_ids), np.ones(len(term_ids), np.int64), 1)
    max_score = (
        Shard(posting_lists, len(texts)).scores(np.arange(len(texts)), *query[:2]).max()
    )

    class CountingShard(Shard):
        scored = 0

        def scores(self, members, *args):
            self.scored += len(members)
            return super().scores(members, *args)

    class NoSummaryShard(CountingShard):
        def block_ceilings(self, term_indices, weights):
            upper_bounds = super().block_ceilings(term_indices, weights)
            return np.full_like(upper_bounds, self.peaks[term_indices] @ weights)

    with_summaries, baseline = (
        cls(posting_lists, len(texts)) for cls in (CountingShard, NoSummaryShard)
    )
    assert with_summaries.best(query, 1)[1] == baseline.best(query, 1)[1] == [max_score]
    assert with_summaries.scored < 0.8 * baseline.scored


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="16 bits"):
        Layout(shard_documents=1 << 16)
    with pytest.raises(ValueError, match="at least one"):
        search(None, None, k=0)
