"""Represent the corpus as a single sequence of word hashes, in document order.

The sequence is stored in *blocks* of whole documents, a few megabytes each. A word's global
position (*place*) packs its block id and its *offset* within the block into one integer, so
positions follow corpus order. Documents are separated by padding, which guarantees a minimum
distance between positions in different documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.llm.batches import Batches, map_partitions
from formtally.llm.hashing import index_words
from formtally.llm.scratch import Scratch

OFFSET_BITS = 31


@dataclass(frozen=True)
class WordBlocks:
    """A materialized table with one row per ``block``.

    Block ids are less than ``count``. ``size`` is the total length, including padding.
    """

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, corpus: DataFrame, padding: int, scratch: Scratch) -> "WordBlocks":
        """Build blocks from a corpus, with ``padding`` empty slots between documents.

        The corpus must have the ``key`` column from ``add_surrogate_key``.
        """

        def build_blocks(batches: Batches) -> Iterator[list]:
            for batch_idx, batch in enumerate(batches):
                hashes, indices, bounds = index_words(batch["text"])
                shifts = padding * np.arange(batch.num_rows)
                lengths = np.diff(bounds)
                words = np.zeros(bounds[-1] + shifts[-1], np.uint32)
                words[np.arange(bounds[-1]) + np.repeat(shifts, lengths)] = hashes[
                    indices
                ]
                documents = pa.StructArray.from_arrays(
                    [
                        batch["key"],
                        batch["doc_id"],
                        bounds[:-1] + shifts,
                        bounds[1:] + shifts,
                    ],
                    ["key", "doc_id", "start", "end"],
                )
                document_list = pa.ListArray.from_arrays([0, len(documents)], documents)
                partition_id = TaskContext.get().partitionId()
                yield [
                    [partition_id],
                    [batch_idx],
                    [len(words)],
                    document_list,
                    [words.tobytes()],
                ]

        texts = corpus.select("key", "doc_id", "text").repartitionByRange("key")
        documents_ddl = (
            "documents array<struct<key: long, doc_id: long, start: long, end: long>>"
        )
        schema = f"part int, turn int, size long, {documents_ddl}, words binary"
        blocks = scratch.store(
            map_partitions(texts.sortWithinPartitions("key"), build_blocks, schema)
        )
        totals = blocks.agg(F.max("part") + 1, F.max("turn") + 1, F.sum("size")).first()
        num_partitions, max_batches, size = (total or 1 for total in totals)
        rows = blocks.selectExpr(
            f"part * {max_batches} + turn AS block", "documents", "words"
        )
        return cls(rows, num_partitions * max_batches, size)


class Block:
    """One row of ``WordBlocks``. ``starts`` and ``ends`` are the offsets of its documents."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, row: int = 0):
        self.place = rows["block"][row].as_py() << OFFSET_BITS
        self.words = np.frombuffer(rows["words"][row].as_buffer(), np.uint32)
        self.keys, self.doc_ids, self.starts, self.ends = (
            field.to_pylist() for field in rows["documents"][row].values.flatten()
        )

    def starts_seed(self, seed_size: int) -> np.ndarray:
        """Return a mask of the start offsets where ``seed_size`` words fit within one document."""
        stops = np.maximum(np.subtract(self.ends, seed_size - 1), self.starts)
        bounds = np.stack([self.starts, stops], axis=1).ravel()
        return np.repeat(
            np.arange(len(bounds)) % 2 == 0, np.diff(bounds, append=len(self.words))
        )
