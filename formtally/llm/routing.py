"""Shuffle pairs of 64-bit integers in packets to avoid the overhead of one Spark row per pair.

A *packet* is a row holding all of a sender's pairs for one ``target``. With too many targets,
packets would degrade to a single pair each, so fan-out is capped at ``FAN_OUT``. Above that, the
shuffle is multi-stage: packets are sent to target ranges, merged there, and split again.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from formtally.llm.batches import join_binary, map_batches, map_groups, split_binary
from formtally.llm.hashing import run_starts
from formtally.operators.skew import get_shuffle_partitions

FAN_OUT = 1024

PACKET_SCHEMA = "target int, tags binary, values binary"

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Route:
    """Routes each ``(tag, value)`` pair to one of ``targets`` destinations based on its tag."""

    targets: int
    target_of: Callable[[np.ndarray], np.ndarray]

    @property
    def first_span(self) -> int:
        """Number of targets that share a packet in the first shuffle stage."""
        span = 1
        while span * FAN_OUT < self.targets:
            span *= FAN_OUT
        return span

    def pack(
        self, tags: np.ndarray, values: np.ndarray, span: int | None = None
    ) -> list:
        """Pack the pairs into columns matching ``PACKET_SCHEMA``."""
        targets = self.target_of(tags) // (span or self.first_span)
        order = np.argsort(
            targets.astype(np.min_scalar_type(self.targets)), kind="stable"
        )
        starts = run_starts(targets[order])
        bounds = np.append(starts, len(order))
        return [
            targets[order[starts]],
            *(split_binary(c[order], bounds) for c in (tags, values)),
        ]

    def deliver(
        self, packets: DataFrame, reduce_fn: Callable[..., list], schema: str
    ) -> DataFrame:
        """Shuffle packets by target and apply ``reduce_fn`` to each target's tags and values."""
        n_partitions = get_shuffle_partitions(packets)
        span = self.first_span
        while span > 1:
            # Salt each target range by source partition id, which is stable across task retries.
            salt = spark_partition_id() % math.ceil(n_partitions * span / self.targets)
            shuffled = packets.withColumn("lane", salt).repartition(
                n_partitions, "target", "lane"
            )
            span //= FAN_OUT
            split = partial(self._split, span)
            packets = map_batches(
                shuffled.sortWithinPartitions("target"), split, PACKET_SCHEMA
            )
        partitioned = packets.repartitionById(min(n_partitions, self.targets), "target")
        return map_groups(
            partitioned, "target", lambda group: reduce_fn(*_unpack(group)), schema
        )

    def _split(self, span: int, batch: pa.RecordBatch) -> Iterator[list]:
        yield self.pack(*_unpack(batch), span)


def _unpack(packets: pa.Table | pa.RecordBatch) -> Pairs:
    return (
        join_binary(packets["tags"], np.int64)[0],
        join_binary(packets["values"], np.int64)[0],
    )
