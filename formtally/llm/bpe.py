"""Divide-and-conquer byte-level BPE encoding, and decoding.

A long text, or a long piece with no split points, is recursively split at its midpoint. The leaves
are encoded independently, and those of a long text are distributed across tasks. Adjacent nodes are
then merged pairwise up the tree. Each merge re-encodes a window of tokens around the boundary,
doubling the window until its first and last tokens are unchanged.

This guarantees correctness: a token sequence is the BPE encoding of its bytes if and only if each
adjacent pair is the encoding of its own bytes, and every output pair comes from such an encoding.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, octet_length

from formtally.llm.batches import limit_arrow_batch_size, map_batches
from formtally.llm.bpe_vocabulary import PIECE_START_FLAG, Segment, Vocabulary
from formtally.llm.corpus import text_or_empty
from formtally.operators.skew import get_shuffle_partitions
from formtally.storage.files import Location

LEAF_CHARS = 32_768

# Merging is quadratic in piece length, so pieces longer than this are also split in half.
PIECE_CHARS = 256

# Encoding uses about 50x the input size in memory, so it runs on smaller batches than the default.
ENCODE_BATCH_BYTES = 1_200_000

_TREE_SCHEMA = "tree struct<doc_id: long, digest: string, copies: int>"

Derivation = Callable[[pa.ListArray], pa.StringArray]


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a byte-level ``tokenizer.json`` from any path that Spark can read."""
    return Vocabulary(Location(spark, path).read_text())


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    leaf_chars: int = LEAF_CHARS,
    **derived_columns: Derivation,
) -> DataFrame:
    """Tokenize each row, including duplicates, into ``doc_id, ids``. Null or empty text has no ids.

    No tokens are inserted, truncated or padded. An added token's literal text encodes as that token.

    Each entry in ``derived_columns`` adds a string column computed from the ids in the same pass,
    such as ``text=vocabulary.decode``. This avoids sending the ids through a second Python process.
    """
    texts_df = docs_df.select(col("doc_id").cast("long"), text_or_empty())
    is_long = octet_length("text") > leaf_chars
    result_fields = ", ".join(
        ["ids array<int>", *(f"{name} string" for name in derived_columns)]
    )

    def encode_batch(batch: pa.RecordBatch) -> Iterator[list]:
        ids = encode_texts(vocabulary, batch["text"].to_pylist(), leaf_chars)
        yield [
            batch["doc_id"],
            ids,
            *(derive(ids) for derive in derived_columns.values()),
        ]

    def merge_batch(batch: pa.RecordBatch) -> Iterator[list]:
        unpack = partial(np.frombuffer, dtype=np.int32)
        ids = _merge_leaves(
            vocabulary,
            [[*map(unpack, leaves)] for leaves in batch["leaves"].to_pylist()],
        )
        yield [
            batch["tree"],
            ids,
            *(derive(ids) for derive in derived_columns.values()),
        ]

    schema = f"doc_id long, {result_fields}"
    short_docs_df = map_batches(
        texts_df.filter(~is_long), encode_batch, schema, ENCODE_BATCH_BYTES
    )
    leaves_df = _encode_distributed(texts_df.filter(is_long), vocabulary, leaf_chars)
    long_docs_df = map_batches(
        leaves_df, merge_batch, f"{_TREE_SCHEMA}, {result_fields}"
    ).selectExpr(
        "tree.doc_id", "ids", *derived_columns, "explode(sequence(1, tree.copies))"
    )
    return short_docs_df.unionByName(long_docs_df.select(*short_docs_df.columns))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, preserving nulls. Invalid UTF-8 becomes U+FFFD."""

    @arrow_udf("string")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    limit_arrow_batch_size(SparkSession.active())
    return decoded(ids)


def encode_texts(
    vocabulary: Vocabulary, texts: list[str], leaf_chars: int = LEAF_CHARS
) -> pa.ListArray:
    """Return the token ids of each text, encoding all leaves as one batch in this process."""
    trees = [
        list(_split_into_leaves(Segment(vocabulary.split(text)), leaf_chars))
        for text in texts
    ]
    encoded = iter(vocabulary.encode([leaf for leaves in trees for leaf in leaves]))
    return _merge_leaves(
        vocabulary, [list(islice(encoded, len(leaves))) for leaves in trees]
    )


def _encode_distributed(
    texts_df: DataFrame, vocabulary: Vocabulary, leaf_chars: int
) -> DataFrame:
    """Return encoded ``leaves`` per ``tree`` key. Rows are deduplicated so each key is unique."""

    def split_texts(batch: pa.RecordBatch) -> Iterator[list]:
        for tree_key, text in zip(batch["tree"], batch["text"].to_pylist()):
            pieces, start_flags = zip(
                *_split_into_leaves(Segment(vocabulary.split(text)), leaf_chars)
            )
            yield [
                pa.repeat(tree_key, len(start_flags)),
                range(len(start_flags)),
                list(pieces),
                list(start_flags),
            ]

    def encode_leaves(batch: pa.RecordBatch) -> Iterator[list]:
        pieces = (
            leaf.values.to_numpy(zero_copy_only=False) for leaf in batch["pieces"]
        )
        encoded = vocabulary.encode(
            list(map(Segment, pieces, batch["opens"].to_pylist()))
        )
        yield [
            batch["tree"],
            batch["leaf"],
            [flagged_ids.tobytes() for flagged_ids in encoded],
        ]

    keyed_df = (
        texts_df.groupBy("doc_id", "text")
        .agg(expr("int(count(*)) AS copies"))
        .selectExpr("struct(doc_id, sha2(text, 256) AS digest, copies) AS tree", "text")
    )
    leaves_df = map_batches(
        keyed_df,
        split_texts,
        f"{_TREE_SCHEMA}, leaf int, pieces array<string>, opens boolean",
    )
    repartitioned_df = leaves_df.repartition(
        get_shuffle_partitions(texts_df), "tree", "leaf"
    )
    return (
        map_batches(
            repartitioned_df,
            encode_leaves,
            f"{_TREE_SCHEMA}, leaf int, marked binary",
            ENCODE_BATCH_BYTES,
        )
        .groupBy("tree")
        .agg(expr("sort_array(collect_list(struct(leaf, marked))).marked AS leaves"))
    )


def _split_into_leaves(segment: Segment, leaf_chars: int) -> Iterator[Segment]:
    """Recursively bisect a segment until every leaf and piece is short enough to encode."""
    pieces = segment.pieces
    lengths = list(map(len, segment.pieces))
    if sum(lengths) <= leaf_chars and max(lengths, default=0) <= PIECE_CHARS:
        yield segment
        return
    end_offsets = np.cumsum(lengths)
    midpoint = end_offsets[-1] // 2
    index = int(np.searchsorted(end_offsets, midpoint, side="right"))
    offset = int(midpoint - (end_offsets[index] - lengths[index]))
    left = [*pieces[:index], pieces[index][:offset]] if offset else pieces[:index]
    yield from _split_into_leaves(Segment(left, segment.opens), leaf_chars)
    yield from _split_into_leaves(
        Segment([pieces[index][offset:], *pieces[index + 1 :]], not offset), leaf_chars
    )


def _merge_leaves(
    vocabulary: Vocabulary, trees: list[list[np.ndarray]]
) -> pa.ListArray:
    """Merge each tree's encoded leaves bottom-up, batching each level across all trees."""
    while pairs := [pair for nodes in trees for pair in zip(nodes[::2], nodes[1::2])]:
        merged = iter(_merge_encoded_pairs(vocabulary, pairs))
        trees = [
            [*islice(merged, len(nodes) // 2), *nodes[len(nodes) // 2 * 2 :]]
            for nodes in trees
        ]
    roots = [root for (root,) in trees]
    ids = np.concatenate([np.zeros(0, np.int32), *roots]) & ~PIECE_START_FLAG
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, roots)]), ids)


def _merge_encoded_pairs(
    vocabulary: Vocabulary, pairs: list[tuple[np.ndarray, np.ndarray]]
) -> list[np.ndarray]:
    """Merge each pair of token sequences by re-encoding a window around their boundary.

    The initial window is wide enough to cover an added token that was split across the boundary.
    """
    merged, radius = {}, vocabulary.longest_added
    while pending := [i for i in range(len(pairs)) if i not in merged]:
        windows = [
            np.concatenate([pairs[i][0][-radius:], pairs[i][1][:radius]])
            for i in pending
        ]
        reencoded = vocabulary.encode(list(map(vocabulary.segment_of, windows)))
        for i, old_ids, new_ids in zip(pending, windows, reencoded):
            prefix = pairs[i][0][:-radius]
            suffix = pairs[i][1][radius:]
            if (not len(prefix) or new_ids[0] == old_ids[0]) and (
                not len(suffix) or new_ids[-1] == old_ids[-1]
            ):
                merged[i] = np.concatenate([prefix, new_ids, suffix])
        radius *= 2
    return [merged[i] for i in range(len(pairs))]
