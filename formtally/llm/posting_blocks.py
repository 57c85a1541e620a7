"""Inverted index with posting lists partitioned into blocks of similar documents.

The corpus is indexed in bounded-size *shards* within each input partition, so even a term that
occurs in every document has one bounded list per shard. Within a shard, terms are ranked by
document frequency, and each document is represented as a vector of BM25 term *impacts*.

Each list is clustered using a subset of its documents as centroids. Each resulting block stores a
*summary*: the element-wise maximum of its document vectors (Bruch et al., 2024). Lists are not
pruned and summaries are rounded up, so a summary is an upper bound for every document in its block.

A search visits a document in the posting list of the rarest query term it contains. A summary
therefore only needs terms up to its own term's rank, which keeps summaries small for long lists.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formtally.llm.batches import (
    Batches,
    join_binary,
    map_batches,
    map_partitions,
    split_binary,
)
from formtally.llm.corpus import text_or_empty
from formtally.llm.hashing import run_starts, split_words
from formtally.llm.scratch import store

# Quantization step for summaries. Impacts are below one million, so each fits in one byte.
SUMMARY_UNIT = 4096

# Number of dimensions that a shard's document vectors are reduced to for clustering.
DIRECTIONS = 16

# Byte translation table: lowercase ASCII and replace non-alphanumeric ASCII with spaces.
_TERM_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

_LIST_COLUMNS = {
    "term": "string",
    "rank": "int",
    "size": "int",
    "members": "binary",
    "impacts": "binary",
    "blocks": "binary",
    "summaries": "binary",
}
_LISTS_PER_BATCH = 256


@dataclass(frozen=True)
class Layout:
    """Shard, block and summary sizes for an index. These do not affect search results.

    Each shard stores summaries for its ``summary_terms`` most frequent terms. Any other term occurs
    in at most ``shard_postings / summary_terms`` of its documents, which form a single block.
    """

    shard_documents: int = 8192
    shard_postings: int = 1 << 20
    block_documents: int = 64
    summary_terms: int = 4096

    def __post_init__(self) -> None:
        if not 0 < self.shard_documents < 1 << 16:
            raise ValueError("a shard numbers its documents in 16 bits")


@dataclass(frozen=True)
class Index:
    """Materialized posting ``lists``, and a ``shards`` table with each shard's ``doc_ids``.

    A list's ``members`` are indices into its shard's ids, stored in block order along with their
    ``impacts``. ``blocks`` holds the block sizes, and ``summaries`` holds ``rank + 1`` bytes per
    block. ``n_documents`` is the number of documents with at least one term.
    """

    lists: DataFrame
    shards: DataFrame
    n_documents: int


def build_index(
    docs: DataFrame, only: pa.Array | None = None, layout: Layout = Layout()
) -> Index:
    """Build an inverted index of the documents, optionally restricted to the terms in ``only``.

    Terms are maximal runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Texts without terms, including nulls, are neither indexed nor counted.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    counts = map_batches(
        texts.select("text"), _count_docs_and_terms, "documents long, terms long"
    )
    n_documents, n_terms = (total or 0 for total in counts.groupBy().sum().first())

    def index_partition(batches: Batches) -> Iterator[list]:
        build_postings = partial(_build_postings, only, n_documents, max(n_terms, 1))
        for shard_index, parts in enumerate(
            _group_into_shards(batches, build_postings, layout)
        ):
            shard_id = TaskContext.get().partitionId() << 32 | shard_index
            doc_ids, postings = _sort_shard_by_id(parts)
            yield [[shard_id], [doc_ids], *([None] for _ in _LIST_COLUMNS)]
            for lists in _build_blocked_lists(postings, len(doc_ids), layout):
                yield [np.full(len(lists[0]), shard_id), [None] * len(lists[0]), *lists]

    columns = ", ".join(f"{name} {dtype}" for name, dtype in _LIST_COLUMNS.items())
    stored = store(
        map_partitions(
            texts, index_partition, f"shard long, doc_ids array<long>, {columns}"
        )
    )
    return Index(
        stored.filter("term IS NOT NULL").drop("doc_ids"),
        stored.filter("term IS NULL").select("shard", "doc_ids"),
        n_documents,
    )


def cluster_points(
    points: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster points by nearest sampled centroid and return their sort order and block bounds."""
    if len(points) <= block_size:
        return np.arange(len(points)), np.array([0, len(points)])
    centroids = points[::block_size]
    nearest = (points @ centroids.T - np.square(centroids).sum(axis=1) / 2).argmax(
        axis=1
    )
    order = np.argsort(nearest.astype(np.uint16), kind="stable")
    return order, np.append(run_starts(nearest[order]), len(order))


def _normalize_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes, normalized to terms and spaces, and each text's bounds."""
    data, bounds = join_binary(texts, np.uint8)
    return np.frombuffer(data.tobytes().translate(_TERM_BYTES), np.uint8), bounds


def _count_docs_and_terms(batch: pa.RecordBatch) -> Iterator[list]:
    data, bounds = _normalize_text_bytes(batch["text"])
    follows_space = np.append(True, data == ord(" "))
    follows_space[bounds] = True
    starts = np.flatnonzero(follows_space[:-1] & (data != ord(" ")))
    yield [[np.count_nonzero(np.diff(np.searchsorted(starts, bounds)))], [len(starts)]]


def _build_postings(
    only: pa.Array | None, n_documents: int, n_terms: int, texts: pa.Array, first: int
) -> pa.Table:
    """Return ``term, member, impact`` for texts numbered from ``first`` (BM25, k1=0.8, b=0.75)."""
    words, bounds = split_words(
        split_binary(*_normalize_text_bytes(texts)).view(pa.string())
    )
    term_ids = words.indices.to_numpy()
    lengths = np.diff(bounds)
    pairs = np.repeat(np.arange(len(texts)) << 32, lengths) | term_ids
    if only is not None:
        pairs = pairs[
            pc.is_in(words.dictionary, only).to_numpy(zero_copy_only=False)[term_ids]
        ]
    pairs, counts = np.unique(pairs, return_counts=True)
    norms = np.array(
        [25 + 75 * length * n_documents // n_terms for length in lengths.tolist()]
    )
    used_ids, term_ids = np.unique(pairs.astype(np.int32), return_inverse=True)
    return pa.table(
        {
            "term": pa.DictionaryArray.from_arrays(
                term_ids, words.dictionary.take(used_ids)
            ),
            "member": ((pairs >> 32) + first).astype(np.uint16),
            "impact": (
                10**9 * counts // (1000 * counts + 8 * norms[pairs >> 32])
            ).astype(np.int32),
        }
    )


def _group_into_shards(
    batches: Batches, build_postings: partial, layout: Layout
) -> Iterator[list[tuple]]:
    """Group consecutive batches into shards, yielding each shard's document ids and postings."""
    parts, n_docs, n_postings = [], 0, 0
    for batch in batches:
        while batch.num_rows:
            capacity = layout.shard_documents - n_docs
            chunk, batch = batch[:capacity], batch[capacity:]
            parts.append(
                (chunk["doc_id"].to_pylist(), build_postings(chunk["text"], n_docs))
            )
            n_docs = n_docs + chunk.num_rows
            n_postings = n_postings + parts[-1][1].num_rows
            if n_docs == layout.shard_documents or n_postings >= layout.shard_postings:
                yield parts
                parts, n_docs, n_postings = [], 0, 0
    if parts:
        yield parts


def _sort_shard_by_id(parts: list[tuple]) -> tuple[list, pa.Table]:
    """Return a shard's ids sorted ascending (nulls last) and its postings renumbered to match."""
    doc_ids = pa.array([doc_id for ids, _ in parts for doc_id in ids], pa.int64())
    order = pc.sort_indices(doc_ids).to_numpy()
    table = pa.concat_tables(table for _, table in parts).combine_chunks()
    members = np.argsort(order).astype(np.uint16)[table["member"].to_numpy()]
    return doc_ids.take(order).to_pylist(), table.set_column(
        1, "member", pa.array(members)
    )


def _build_blocked_lists(
    postings: pa.Table, n_docs: int, layout: Layout
) -> Iterator[list]:
    """Yield a shard's posting lists in batches, as columns matching ``_LIST_COLUMNS``."""
    if not postings.num_rows:
        return
    encoded = postings["term"].combine_chunks()
    sizes = np.bincount(encoded.indices.to_numpy())
    by_size = np.argsort(-sizes, kind="stable")
    terms, sizes = encoded.dictionary.take(by_size), sizes[by_size]
    ranks = np.argsort(by_size)[encoded.indices.to_numpy()]
    order = np.argsort(ranks.astype(np.min_scalar_type(len(sizes))), kind="stable")
    members, impacts = (
        postings[name].to_numpy()[order] for name in ("member", "impact")
    )
    bounds = np.append(0, np.cumsum(sizes))

    def build_columns(start: int, end: int) -> list:
        packed = (
            split_binary(values, bounds[start : end + 1])
            for values in (members, impacts)
        )
        return [terms[start:end], np.arange(start, end), sizes[start:end], *packed]

    n_frequent = min(len(sizes), layout.summary_terms)
    vectors = np.zeros((n_docs, n_frequent), np.uint8)
    head = slice(bounds[n_frequent])
    vectors[members[head], ranks[order[head]]] = -(-impacts[head] // SUMMARY_UNIT)
    points = _reduce_dimensions(vectors)
    for start, end in pairwise([*range(0, n_frequent, _LISTS_PER_BATCH), n_frequent]):
        blocks, summaries = [], []
        for rank in range(start, end):
            span = slice(bounds[rank], bounds[rank + 1])
            order, offsets = cluster_points(
                points[members[span]], layout.block_documents
            )
            members[span], impacts[span] = members[span][order], impacts[span][order]
            rows = vectors[members[span], : rank + 1]
            blocks.append(np.diff(offsets).astype(np.uint16).tobytes())
            summaries.append(
                b"".join(rows[a:b].max(axis=0) for a, b in pairwise(offsets.tolist()))
            )
        yield [*build_columns(start, end), blocks, summaries]
    if n_rare := len(sizes) - n_frequent:
        single_blocks = split_binary(
            sizes[n_frequent:].astype(np.uint16), np.arange(n_rare + 1)
        )
        yield [*build_columns(n_frequent, len(sizes)), single_blocks, [None] * n_rare]


def _reduce_dimensions(vectors: np.ndarray) -> np.ndarray:
    """Project vectors onto a high-variance subspace using a randomized range finder."""
    rng = np.random.default_rng(0)
    chunks = np.array_split(vectors, vectors.size // (1 << 20) + 1)
    sketch = sum(
        rng.standard_normal((DIRECTIONS, len(c)), np.float32) @ c for c in chunks
    )
    basis = np.linalg.qr(sketch.T).Q
    return np.concatenate([chunk @ basis for chunk in chunks])
