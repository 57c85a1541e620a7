"""Self-join of fingerprints by Hamming distance, using a sharded vantage-point tree.

The top of the tree is built from a bounded sample, and its leaves are the *shards*. The sample only
affects load balancing, not the result. Each fingerprint is *indexed* in one home shard and *probes*
every later shard whose region its radius overlaps, so each pair is found exactly once. A task
builds the subtree over a shard's own fingerprints and streams the probes through it.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from formtally.llm.batches import Batches, join_binary, map_batches, split_binary
from formtally.llm.hashing import run_starts
from formtally.llm.vantage_tree import VantageTree
from formtally.operators.skew import get_shuffle_partitions

LEAF_SIZE = 64
SAMPLES_PER_SHARD = 64

# Use one shard per shuffle partition, subject to these limits on indexed fingerprints per shard.
MIN_SHARD_SIZE = 16_384
MAX_SHARD_SIZE = 2_000_000

# Caps the size of the sample and of the tree sent to tasks. Shards only outgrow MAX_SHARD_SIZE
# beyond 30 billion points.
MAX_SHARDS = 16_384

_QUERY_BATCH_SIZE = 65_536
_PAIR_BATCH_SIZE = 500_000

_PROBE_DTYPE = np.dtype([("fingerprint", np.uint64), ("bound", np.int8)])


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    spanning: bool = False,
    smallest_shard: int = MIN_SHARD_SIZE,
) -> DataFrame:
    """Return one ``a, b`` row per pair of ``fingerprint`` values within ``max_distance`` bits.

    The fingerprints must be distinct and should be materialized, as they are read three times. With
    ``spanning``, tasks emit fewer pairs with the same connected components, so a dense cluster
    produces about one row per member. A retried task may choose different pairs, so materialize
    that output before shuffling it.
    """
    points = fingerprints.select("fingerprint")
    n_points = points.count()
    target_shards = max(
        min(get_shuffle_partitions(points), n_points // smallest_shard),
        n_points // MAX_SHARD_SIZE + 1,
    )
    n_shards = min(target_shards, MAX_SHARDS)
    depth = math.ceil(math.log2(max(n_points / LEAF_SIZE, n_shards, 2)))
    field_bits = max(2, 64 // depth)
    sample = _sample_fingerprints(points, n_points, n_shards * SAMPLES_PER_SHARD)
    top = VantageTree(sample, max(1, len(sample) * 3 // (2 * n_shards)), field_bits)

    partitioned_probes = (
        map_batches(
            points,
            partial(_route_to_shards, top, max_distance),
            "shard int, visiting boolean, visits binary",
        )
        .repartitionById(len(top.leaves), "shard")
        .sortWithinPartitions("shard", "visiting")
    )
    unused_by_shard = [leaf.unused for leaf in top.leaves]

    def search_partition(batches: Batches) -> Batches:
        matches = _search_shards(
            _unpack_shard_runs(batches), unused_by_shard, field_bits, max_distance
        )
        for pairs in _coalesce_arrays(matches, _PAIR_BATCH_SIZE):
            a, b = _link_to_component_min(pairs) if spanning else pairs
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    return partitioned_probes.mapInArrow(search_partition, "a long, b long")


def _sample_fingerprints(
    points: DataFrame, n_points: int, sample_size: int
) -> np.ndarray:
    hash_col = xxhash64("fingerprint")
    sampled = points.filter(
        pmod(hash_col, lit(max(1, n_points // (2 * sample_size)))) == 0
    )
    return (
        sampled.orderBy(hash_col)
        .limit(sample_size)
        .toArrow()["fingerprint"]
        .to_numpy()
        .view(np.uint64)
    )


def _route_to_shards(
    top: VantageTree, radius: int, batch: pa.RecordBatch
) -> Iterator[list]:
    """Pack each shard's probes into one row for its own points and one for cross-shard points."""
    points = batch["fingerprint"].to_numpy().view(np.uint64)
    home_shard = np.zeros(len(points), np.int64)
    for leaf, member_idx, _ in top.reach(points, 0):
        home_shard[member_idx] = leaf.number
    rows = []
    for leaf, probe_idx, bounds in top.reach(points, radius):
        probes = np.rec.fromarrays([points[probe_idx], bounds], dtype=_PROBE_DTYPE)
        rows.append((leaf.number, False, probes[home_shard[probe_idx] == leaf.number]))
        rows.append((leaf.number, True, probes[home_shard[probe_idx] < leaf.number]))
    shards, is_cross_shard, probes = zip(*(row for row in rows if len(row[2])))
    packed = split_binary(np.concatenate(probes), np.cumsum([0, *map(len, probes)]))
    yield [list(shards), list(is_cross_shard), packed]


def _unpack_shard_runs(batches: Batches) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Unpack sorted rows to ``shard, is_cross_shard, probes``, merging runs with the same key."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_cross_shard = batch["visiting"].to_numpy(zero_copy_only=False)
        probes, offsets = join_binary(batch["visits"], _PROBE_DTYPE)
        starts = run_starts(2 * shards + is_cross_shard)
        for row_idx, run_probes in zip(starts, np.split(probes, offsets[starts[1:]])):
            yield shards[row_idx], is_cross_shard[row_idx], run_probes


def _search_shards(
    runs: Iterator[tuple], unused_by_shard: list[int], field_bits: int, radius: int
) -> Iterator[np.ndarray]:
    tree_by_shard = {}
    for (shard, is_cross_shard), shard_runs in groupby(runs, itemgetter(0, 1)):
        probes = map(itemgetter(2), shard_runs)
        if not is_cross_shard:
            probes = list(probes)
            shard_points = np.sort(np.concatenate(probes)["fingerprint"])
            tree_by_shard = {
                shard: VantageTree(
                    shard_points, LEAF_SIZE, field_bits, unused_by_shard[shard]
                )
            }
        for probe_batch in _coalesce_arrays(probes, _QUERY_BATCH_SIZE):
            queries = np.ascontiguousarray(probe_batch["fingerprint"])
            for pairs in tree_by_shard[shard].pairs(
                queries, radius, probe_batch["bound"]
            ):
                yield pairs if is_cross_shard else pairs[:, pairs[0] < pairs[1]]


def _coalesce_arrays(
    arrays: Iterable[np.ndarray], target_size: int
) -> Iterator[np.ndarray]:
    """Concatenate small arrays along their last axis into batches of about ``target_size``."""
    buffer, buffered_size = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_size += array.shape[-1]
        if buffered_size >= target_size:
            yield np.concatenate(buffer, axis=-1)
            buffer, buffered_size = [], 0
    if buffered_size:
        yield np.concatenate(buffer, axis=-1)


def _link_to_component_min(pairs: np.ndarray) -> np.ndarray:
    """Pair each fingerprint with the minimum of its connected component, omitting self-pairs."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(pairs.shape)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    return np.stack([nodes, nodes[parents]])[:, nodes != nodes[parents]]
