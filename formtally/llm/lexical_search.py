"""Exact BM25 search that prunes posting list blocks whose score upper bound is too low.

*Queries* are a table with ``item_id`` and ``text`` columns. They are hashed into bounded batches
and joined to their terms' posting lists (see ``posting_blocks``), and each batch searches each
shard independently. A few shards are searched first. Their scores become thresholds for the rest,
which can then skip most blocks and emit only candidates that could still reach the top k.
"""

import math
import string
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    desc,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    translate,
)

from formtally.llm.batches import join_binary, map_cogroups
from formtally.llm.corpus import text_or_empty
from formtally.llm.posting_blocks import SUMMARY_UNIT, Index, Layout, build_index
from formtally.llm.scratch import Scratch, store
from formtally.operators.skew import join_lookup

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# If the queries total at most this many characters, only their terms are indexed.
FEW_QUERY_CHARS = 1 << 20

TERMS_PER_BATCH = 100_000

# One in this many shards is searched in the initial round.
INITIAL_ROUND_SIZE = 8


class Query(NamedTuple):
    """A query's posting list indices in a shard (ascending), term weights and minimum score."""

    lists: np.ndarray
    weights: np.ndarray
    floor: int


class Shard:
    """One shard's posting lists for a batch of queries, most frequent term first."""

    def __init__(self, posting_lists: pa.Table, n_documents: int):
        self.documents = n_documents
        self.ranks = posting_lists["rank"].to_numpy()
        self.members, self.bounds = join_binary(posting_lists["members"], np.uint16)
        self.blocks, self.block_bounds = join_binary(posting_lists["blocks"], np.uint16)
        self.summaries, self.summary_bounds = join_binary(
            posting_lists["summaries"], np.uint8
        )
        impacts, _ = join_binary(posting_lists["impacts"], np.int32)
        self.peaks = np.maximum.reduceat(impacts, self.bounds[:-1]).astype(np.int64)
        list_ids = np.repeat(np.arange(len(self.ranks)), np.diff(self.bounds))
        cells = self.members.astype(np.int64) * len(self.ranks) + list_ids
        doc_order = np.argsort(self.members, kind="stable")
        self.cells = cells[doc_order]
        self.impacts = impacts[doc_order]

    def best(self, query: Query, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` documents that reach ``query.floor``.

        Posting lists are scanned rarest term first. Documents containing a rarer term than the
        current one have already been scored or pruned, so the upper bounds exclude those terms.
        """
        members = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        threshold = query.floor
        unseen = np.ones(self.documents, bool)
        upper_bounds = np.cumsum(query.weights * self.peaks[query.lists])
        for n_terms in range(len(query.lists), 0, -1):
            if upper_bounds[n_terms - 1] < threshold:
                break
            list_ids = query.lists[:n_terms]
            weights = query.weights[:n_terms]
            postings = _row(self.members, self.bounds, list_ids[-1])
            block_sizes = _row(self.blocks, self.block_bounds, list_ids[-1])
            is_competitive = np.repeat(
                self.block_ceilings(list_ids, weights) >= threshold, block_sizes
            )
            candidates = postings[is_competitive & unseen[postings]].astype(np.int64)
            unseen[postings] = False
            if len(candidates):
                members = np.append(members, candidates)
                scores = np.append(scores, self.scores(candidates, list_ids, weights))
                top_idx = np.flatnonzero(scores >= threshold)
                top_idx = top_idx[np.lexsort((members[top_idx], -scores[top_idx]))[:k]]
                members = members[top_idx]
                scores = scores[top_idx]
                threshold = scores[-1] if len(top_idx) == k else threshold
        return members, scores

    def block_ceilings(self, list_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a score upper bound for each block of the last posting list."""
        summaries = _row(self.summaries, self.summary_bounds, list_ids[-1])
        if not len(summaries):
            return np.array([self.peaks[list_ids] @ weights])
        ranks = self.ranks[list_ids]
        return summaries.reshape(-1, ranks[-1] + 1)[:, ranks] @ weights * SUMMARY_UNIT

    def scores(
        self, members: np.ndarray, list_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for the given documents, in chunks to limit memory use."""
        totals = np.empty(len(members), np.int64)
        chunk_size = max((1 << 20) // len(list_ids), 1)
        for start in range(0, len(members), chunk_size):
            cells = (
                members[start : start + chunk_size, None] * len(self.ranks) + list_ids
            )
            positions = np.minimum(
                np.searchsorted(self.cells, cells), len(self.cells) - 1
            )
            impacts = self.impacts[positions] * (self.cells[positions] == cells)
            totals[start : start + chunk_size] = impacts @ weights
        return totals


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, layout: Layout = Layout()
) -> DataFrame:
    """Index the documents and ``search`` them. For small query sets, index only the query terms."""
    texts = queries.select(text_or_empty())
    term_filter = None
    if (texts.agg(F.sum(length("text"))).first()[0] or 0) <= FEW_QUERY_CHARS:
        term_filter = (
            texts.select(_explode_terms()).distinct().toArrow()["term"].combine_chunks()
        )
    return search(build_index(docs, term_filter, layout), queries, k)


def search(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    terms_per_batch: int = TERMS_PER_BATCH,
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for each query's top ``k`` documents scoring above 0.

    Scores are integers. Each query term, including repeats, contributes its impact in the document
    times ``floor(1000 ln((2 N + 2) / (2 df + 1)))``, where ``df`` is its document frequency among
    ``N`` documents. Ties are broken by ascending ``doc_id`` with nulls last, and ranks start at 1.

    Every row is a separate query or document, even with a null or duplicate id. A query without
    terms, such as a null, returns no rows. The result is empty if there are no documents.
    """
    if k < 1:
        raise ValueError("a search returns at least one document per query")
    with Scratch() as scratch:
        query_id = monotonically_increasing_id().alias("query")
        keyed_queries = scratch.store(
            queries.select(query_id, "item_id", text_or_empty())
        )
        terms = scratch.store(_compute_term_weights(index, keyed_queries, scratch))
        n_batches = max(math.ceil(terms.count() / terms_per_batch), 1)
        terms = terms.withColumn("batch", expr(f"pmod(xxhash64(query), {n_batches})"))

        def search_shards(
            shard_filter: Column, terms_with_thresholds: DataFrame
        ) -> DataFrame:
            uses_agg = expr("collect_list(struct(query, weight, floor)) AS uses")
            batch_terms = scratch.store(
                terms_with_thresholds.groupBy("batch", "term").agg(uses_agg)
            )
            batch_ids = expr(f"explode(sequence(0L, {n_batches - 1}))")
            return map_cogroups(
                join_lookup(
                    index.lists.filter(shard_filter),
                    batch_terms,
                    "term",
                    spread_by="shard",
                ),
                index.shards.filter(shard_filter).withColumn("batch", batch_ids),
                ["batch", "shard"],
                lambda posting_lists, shard: _search_shard(posting_lists, shard, k),
                "query long, doc_id long, score long",
            )

        is_initial_shard = expr(f"pmod(xxhash64(shard), {INITIAL_ROUND_SIZE}) = 0")
        initial_hits = search_shards(
            is_initial_shard, terms.withColumn("floor", lit(1))
        )
        initial_top_k = scratch.store(_top_k_per_query(initial_hits, k))
        thresholds = initial_top_k.filter(f"rank = {k}").selectExpr(
            "query", "score AS floor"
        )
        remaining_hits = search_shards(
            ~is_initial_shard,
            terms.join(thresholds, "query", "left").fillna(1, "floor"),
        )
        top_k = _top_k_per_query(initial_top_k.drop("rank").union(remaining_hits), k)
        return store(
            top_k.join(keyed_queries, "query").select(
                "item_id", "rank", "doc_id", "score"
            )
        )


def _explode_terms() -> Column:
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return explode(regexp_extract_all(lowercased, lit(TERM), 0)).alias("term")


def _compute_term_weights(
    index: Index, queries: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``query, term, weight`` for the indexed query terms with a positive IDF."""
    term_counts = scratch.store(
        queries.select("query", _explode_terms()).groupBy("query", "term").count()
    )
    query_terms = scratch.store(term_counts.select("term").distinct())
    idf = expr(f"floor(1000 * ln({2 * index.n_documents + 2}D / (2 * sum(size) + 1)))")
    posting_lists = join_lookup(
        index.lists, query_terms, "term", "left_semi", spread_by="shard"
    )
    term_idfs = scratch.store(
        posting_lists.groupBy("term").agg(idf.alias("rarity")).filter("rarity > 0")
    )
    return join_lookup(term_counts, term_idfs, "term", spread_by="query").selectExpr(
        "query", "term", "count * rarity AS weight"
    )


def _search_shard(posting_lists: pa.Table, shard: pa.Table, k: int) -> list:
    if not posting_lists.num_rows:
        return [[], [], []]
    posting_lists = posting_lists.sort_by("rank")
    doc_ids = shard["doc_ids"][0].values
    searcher = Shard(posting_lists, len(doc_ids))
    terms_by_query = defaultdict(list)
    for list_id, query_terms in enumerate(posting_lists["uses"].to_pylist()):
        for query_term in query_terms:
            terms_by_query[query_term["query"], query_term["floor"]].append(
                (list_id, query_term["weight"])
            )
    hits = []
    for (query_id, threshold), weighted_terms in terms_by_query.items():
        members, scores = searcher.best(
            Query(*np.array(weighted_terms).T, threshold), k
        )
        hits.append((np.full(len(members), query_id), members, scores))
    query_ids, members, scores = map(np.concatenate, zip(*hits))
    return [query_ids, doc_ids.take(members), scores]


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Rank and keep each query's top ``k`` hits. Spark also applies the limit before shuffling."""
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        f"rank <= {k}"
    )


def _row(values: np.ndarray, offsets: np.ndarray, row_idx: int) -> np.ndarray:
    return values[offsets[row_idx] : offsets[row_idx + 1]]
