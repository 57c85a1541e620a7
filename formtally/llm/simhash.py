"""Cluster near-duplicate documents by their 64-bit SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before comparison, so any number of copies becomes a single node.
``hamming_join`` finds the edges between nodes, and each connected component is a duplicate group.
"""

from itertools import batched, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh64_digest

from formtally.llm.batches import map_values
from formtally.llm.corpus import add_surrogate_key, exclude_by_key
from formtally.llm.hamming_join import MIN_SHARD_SIZE, find_near_pairs
from formtally.llm.scratch import Scratch, store
from formtally.operators.graphs import connected_components
from formtally.operators.skew import join_lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Small enough that the 16-bit counters cannot overflow.
_SHINGLES_PER_BATCH = 32_768


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting repeats.
    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    ``shingle_words`` is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    bit_counts = np.zeros(64, np.int64)
    for digests in batched(
        map(xxh64_digest, shingles, repeat(HASH_SEED)), _SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - size + 1).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    smallest_shard: int = MIN_SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, kept`` for every input row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    minimum ``doc_id`` in the connected component, and is null only if all its ids are null. Exactly
    one row per component, a row with that id, is marked ``kept``. Null texts and texts with no
    words are grouped like any other duplicates.
    """
    return _group_by_fingerprint(
        add_surrogate_key(docs), shingle_words, max_distance, smallest_shard
    ).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as ``kept``."""
    corpus = add_surrogate_key(docs)
    groups = _group_by_fingerprint(corpus, shingle_words, max_distance, MIN_SHARD_SIZE)
    return exclude_by_key(corpus, groups.filter("NOT kept"))


def _group_by_fingerprint(
    corpus: DataFrame, shingle_words: int, max_distance: int, smallest_shard: int
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    One fingerprint or component may cover much of the corpus, so joins on those keys are salted.
    """
    simhash_col = map_values(
        lambda text: fingerprint(text, shingle_words), "long", "text"
    )
    documents = store(corpus.select("key", "doc_id", simhash_col.alias("fingerprint")))
    min_id_aggs = expr("min(key) AS key"), expr("min(doc_id) AS doc_id")
    with Scratch() as scratch:
        nodes = scratch.store(documents.groupBy("fingerprint").agg(*min_id_aggs))
        edges = scratch.store(
            find_near_pairs(
                nodes, max_distance, spanning=True, smallest_shard=smallest_shard
            )
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        connected_nodes = scratch.store(nodes.join(components, "fingerprint"))
        representatives = scratch.store(
            connected_nodes.groupBy("component").agg(*min_id_aggs)
        )
        members = connected_nodes.select("fingerprint", "component")
        labels = store(
            join_lookup(members, representatives, "component", spread_by="fingerprint")
            .drop("component")
            .unionByName(nodes)
            .groupBy("fingerprint")
            .agg(expr("min(key) AS first_key"), expr("min(doc_id) AS component_id"))
        )
    return join_lookup(documents, labels, "fingerprint", spread_by="key").selectExpr(
        "key", "doc_id", "fingerprint", "component_id", "key = first_key AS kept"
    )
