"""Corpus-wide n-gram counts for every token position, without shuffling one row per token.

The corpus is stored as *blocks*, each holding the hashed tokens of a few megabytes of documents.
Each block sends its distinct n-grams and their local counts to *shards* of the hash range. A shard
sums the counts and responds to each block with only the totals, in request order. An n-gram thus
reaches its shard once per block regardless of frequency, and no count table is broadcast or
collected.

One row per block-shard pair does not scale to thousands of each, so requests are then routed over
several hops with bounded fan-out. A block sends requests to whole ranges of shards, and a *relay*
merges the requests for one range from several blocks with the same role. It sums their counts and
sends requests to narrower ranges, just as a block would. Responses follow the reverse path.

N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, pmod, xxhash64

from formtally.llm.batches import (
    join_binary,
    join_varints,
    map_batches,
    map_cogroups,
    map_groups,
    split_binary,
    split_varints,
)
from formtally.llm.hashing import index_words, mix64
from formtally.llm.scratch import Scratch

TOKENS_PER_SHARD = 1_000_000

_REQUEST_SCHEMA = "asker long, role int, shard long, ngrams binary, counts binary"
_RESPONSE_SCHEMA = (
    "asker long, role int, shard long, trained binary, retained binary, kinds long"
)
_RELAY_KEYS = ["shard", "role", "relay"]

# Sentinel hashes that mark the start and end of a document.
_START_TOKEN = np.uint64(0x243F6A8885A308D3)
_END_TOKEN = np.uint64(0x13198A2E03707344)


class Role(IntEnum):
    """How a document contributes to the model. All documents in a block have the same role."""

    UNSEEN = 0
    RETAINED = 1
    DELETED = 2


@dataclass(frozen=True)
class Network:
    """Routing topology from blocks to shards.

    In each of the ``hops``, a requester sends to at most ``fan_out`` ranges, and about ``fan_in``
    requesters are grouped together. A group's size is thus between that of a block and a shard.
    """

    hops: int
    fan_out: int
    fan_in: int

    @classmethod
    def connecting(cls, n_blocks: int, shards: int, most_fan_out: int) -> "Network":
        """Build the minimum-hop network from ``n_blocks`` blocks to at least ``shards`` shards."""
        if most_fan_out < 2:
            raise ValueError("the fan-out must be at least two")
        hops = 1
        while most_fan_out**hops < max(n_blocks, shards):
            hops += 1
        degrees = (
            min(math.ceil(n ** (1 / hops)), most_fan_out) for n in (shards, n_blocks)
        )
        return cls(hops, *degrees)


class Block:
    """A deserialized token block. Every document is terminated by an end token."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row["block"][0].as_py()
        self.role = row["role"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        word_hashes = np.frombuffer(row["words"][0].as_buffer(), np.uint64)
        self._tokens = word_hashes[_from_byte_planes(row["tokens"][0].as_buffer())]

    def ngrams(self, order: int) -> np.ndarray:
        """Hash the n-gram ending at each token. N-grams never cross document boundaries."""
        if order == 1:
            return self._tokens
        return mix64(self.previous(self.ngrams(order - 1), _START_TOKEN)) ^ self._tokens

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def counts(self, answers: pa.Table, order: int, column: str) -> np.ndarray:
        """Return per-token counts from one column of this block's ``count_ngrams`` rows."""
        answers = answers.filter(pc.equal(answers["order"], order)).sort_by("shard")
        return join_varints(answers[column])[
            np.unique(self.ngrams(order), return_inverse=True)[1]
        ]


def build_token_blocks(docs: DataFrame) -> DataFrame:
    """Pack ``doc_id, role, text`` rows into blocks. Block IDs are only stable once materialized."""
    schema = (
        "role int, doc_ids array<long>, lengths array<long>, n_tokens long, "
        "words binary, tokens binary"
    )
    return map_batches(docs, _pack_blocks, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def count_ngrams(
    blocks: DataFrame, order: int, network: Network, scratch: Scratch
) -> DataFrame:
    """Return n-gram counts in at most ``fan_out`` rows per block, materialized in ``scratch``.

    ``trained`` holds counts over retained and deleted documents. ``retained`` holds counts over
    retained documents alone, and is only populated for deleted blocks. ``kinds`` sums to the number
    of distinct n-grams in the training data.
    """
    requests = map_batches(
        blocks, partial(_build_block_requests, order, network.fan_out), _REQUEST_SCHEMA
    )
    with Scratch() as relay_scratch:
        requests_by_hop = []
        for hop in range(1, network.hops):
            relay_id = pmod(
                xxhash64("asker"), lit(network.fan_in ** (network.hops - hop))
            )
            requests_by_hop.append(
                relay_scratch.store(requests.withColumn("relay", relay_id))
            )
            merge_requests = partial(
                _merge_relay_requests, network.fan_out ** (hop + 1)
            )
            requests = map_groups(
                requests_by_hop[-1], _RELAY_KEYS, merge_requests, _REQUEST_SCHEMA
            )
        responses = map_groups(requests, "shard", _answer_requests, _RESPONSE_SCHEMA)
        for hop_requests in reversed(requests_by_hop):
            hop_responses = responses.withColumnsRenamed(
                {"asker": "relay", "shard": "part"}
            )
            hop_responses = hop_responses.withColumn(
                "shard", expr(f"part DIV {network.fan_out}")
            )
            responses = map_cogroups(
                hop_requests,
                hop_responses,
                _RELAY_KEYS,
                _build_relay_responses,
                _RESPONSE_SCHEMA,
            )
        responses = responses.withColumnRenamed("asker", "block")
        return scratch.store(responses.withColumn("order", lit(order)))


def _pack_blocks(batch: pa.RecordBatch) -> Iterator[list]:
    for role in pc.unique(batch["role"]).to_pylist():
        docs = batch.filter(pc.equal(batch["role"], role))
        word_hashes, tokens, offsets = index_words(docs["text"])
        tokens = np.insert(tokens, offsets[1:], len(word_hashes))
        yield [
            [role],
            [docs["doc_id"].to_pylist()],
            [np.diff(offsets) + 1],
            [len(tokens)],
            [np.append(word_hashes, _END_TOKEN).tobytes()],
            [_to_byte_planes(tokens)],
        ]


def _build_block_requests(
    order: int, ranges: int, batch: pa.RecordBatch
) -> Iterator[list]:
    for row in range(batch.num_rows):
        block = Block(batch.slice(row, 1))
        ngrams, counts = np.unique(block.ngrams(order), return_counts=True)
        yield _partition_requests(block.number, block.role, ngrams, counts, ranges)


def _merge_relay_requests(ranges: int, questions: pa.Table) -> list:
    """Build a relay's outgoing requests by deduplicating n-grams and summing their counts."""
    ngrams, ngram_ids = np.unique(
        join_binary(questions["ngrams"], np.uint64)[0], return_inverse=True
    )
    counts = np.bincount(ngram_ids, join_varints(questions["counts"])).astype(np.int64)
    relay_id, role = (questions[name][0].as_py() for name in ("relay", "role"))
    return _partition_requests(relay_id, role, ngrams, counts, ranges)


def _answer_requests(questions: pa.Table) -> list:
    ngrams, offsets = join_binary(questions["ngrams"], np.uint64)
    ngram_ids = pa.array(ngrams).dictionary_encode().indices.to_numpy()
    counts = join_varints(questions["counts"])
    roles = np.repeat(questions["role"].to_numpy().astype(np.int8), np.diff(offsets))
    trained = np.bincount(ngram_ids, counts * (roles != Role.UNSEEN)).astype(np.int64)
    retained = np.bincount(ngram_ids, counts * (roles == Role.RETAINED)).astype(
        np.int64
    )
    retained_for_deleted = retained[ngram_ids[roles == Role.DELETED]]
    return _build_responses(
        questions,
        offsets,
        trained[ngram_ids],
        retained_for_deleted,
        np.count_nonzero(trained),
    )


def _build_relay_responses(questions: pa.Table, answers: pa.Table) -> list:
    """Map the responses to a relay's merged requests back to the original requests."""
    ngrams, offsets = join_binary(questions["ngrams"], np.uint64)
    ngram_ids = np.unique(ngrams, return_inverse=True)[1]
    answers = answers.sort_by("part")
    trained = join_varints(answers["trained"])
    retained = join_varints(answers["retained"])
    retained_for_deleted = retained[ngram_ids] if len(retained) else retained
    return _build_responses(
        questions,
        offsets,
        trained[ngram_ids],
        retained_for_deleted,
        pc.sum(answers["kinds"]).as_py(),
    )


def _partition_requests(
    requester_id: int, role: int, ngrams: np.ndarray, counts: np.ndarray, ranges: int
) -> list:
    """Partition sorted, distinct n-grams into equal hash ranges, one row per non-empty range."""
    range_ids, starts = np.unique(
        (ngrams >> 32) * np.uint64(ranges) >> 32, return_index=True
    )
    offsets = np.append(starts, len(ngrams))
    return [
        np.full(len(range_ids), requester_id),
        np.full(len(range_ids), role, np.int32),
        range_ids.astype(np.int64),
        split_binary(ngrams, offsets),
        split_varints(counts, offsets),
    ]


def _build_responses(
    questions: pa.Table,
    offsets: np.ndarray,
    trained: np.ndarray,
    retained: np.ndarray,
    n_distinct: int,
) -> list:
    """Build one row per request from totals in request order (``retained``: deleted role only)."""
    deleted_sizes = np.diff(offsets) * (questions["role"].to_numpy() == Role.DELETED)
    return [
        *questions.select(["asker", "role", "shard"]).columns,
        split_varints(trained, offsets),
        split_varints(retained, np.append(0, np.cumsum(deleted_sizes))),
        np.pad(np.array([n_distinct], np.int64), (0, len(questions) - 1)),
    ]


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Group the bytes of uint32 values by position, so the high-order bytes compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: pa.Buffer) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
