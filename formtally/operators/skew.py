"""Utilities for mitigating data skew caused by hot keys and row explosion."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

Names = str | Sequence[str | Column]

ROWS_PER_SLICE = 5_000

# More salt buckets per shuffle partition than this will not distribute a key any more evenly.
SLICES_PER_PARTITION = 16

# Cap the hot key list so that it is safe to broadcast. Any key below the cutoff accounts for less
# than 0.01% of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000

# Skew is negligible for inputs up to this fraction of the maximum file split size.
SMALL_INPUT_SHARE = 0.2

# In-memory aggregates take roughly 20x the on-disk size of their source rows.
SOURCE_BYTES_PER_TASK = 4 << 20

# The optimizer's estimate exceeds this when the size is unknown, e.g. for a database table.
_UNKNOWN_BYTES = 1 << 56


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, based on its source file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    return estimated_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def max_split_bytes(rows: DataFrame) -> int:
    """Return the maximum number of bytes that one scan task reads from a splittable file."""
    return _get_sql_conf(rows).filesMaxPartitionBytes()


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition input that is too small for the scan to split, before expensive per-row work.

    A small file has only one or two row groups, so it would use only one or two cores. Larger
    input is returned unchanged so that it can be aggregated within its scan partitions.
    """
    threshold_bytes = SMALL_INPUT_SHARE * max_split_bytes(rows)
    return rows.repartition(*keys) if estimated_bytes(rows) <= threshold_bytes else rows


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for repartitioning before rows are exploded.

    Without an explicit count, adaptive query execution (AQE) coalesces by the pre-explode size.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, even after a groupBy on the same keys."""
    return rows.repartition(get_shuffle_partitions(rows), xxhash64(*keys))


def is_small(rows: DataFrame, sources: Collection[DataFrame]) -> bool:
    """Return whether ``sources`` are small enough that partitioning does not matter."""
    return sum(map(estimated_bytes, sources)) <= SMALL_INPUT_SHARE * max_split_bytes(
        rows
    )


def estimate_partitions(rows: DataFrame, sources: Collection[DataFrame]) -> int:
    """Estimate the partition count needed to sort wide aggregates of ``sources`` in memory.

    The result is never less than the session's shuffle partition count.
    """
    source_bytes = sum(map(estimated_bytes, sources))
    shuffle_partitions = get_shuffle_partitions(rows)
    num_partitions = (
        source_bytes // SOURCE_BYTES_PER_TASK
        if source_bytes < _UNKNOWN_BYTES
        else shuffle_partitions
    )
    return min(
        max(num_partitions, shuffle_partitions),
        SLICES_PER_PARTITION * shuffle_partitions,
    )


def repartition_if_large(
    rows: DataFrame, sources: Collection[DataFrame], *keys: str
) -> DataFrame:
    """Repartition wide aggregates based on the size of their ``sources``, unless those are small.

    These rows compress so well that AQE, which sizes partitions by shuffle bytes, would give a task
    several hundred megabytes per sort or aggregation. The keys must not be heavily skewed.
    """
    return (
        rows
        if is_small(rows, sources)
        else rows.repartition(estimate_partitions(rows, sources), *keys)
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Names,
    how: str = "inner",
    *,
    spread_by: Names,
) -> DataFrame:
    """Join to a lookup table with few rows per key: broadcast if it fits, otherwise salt."""
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), _as_list(on), how)
    return join_salted(rows, lookup_df, on, how, spread_by=spread_by)


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Names,
    how: str = "inner",
    *,
    spread_by: Names,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Run a salted shuffle join that distributes hot and null keys across tasks.

    Rows of a hot key are hashed into salt buckets by the ``spread_by`` columns, which must
    distinguish those rows, and its lookup rows are replicated to every bucket. AQE cannot handle
    this skew when the lookup table is an aggregate on the join key, which is the usual case here.

    ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    join_keys = _as_list(on)
    keys_not_null = expr(" AND ".join(f"{key} IS NOT NULL" for key in join_keys))
    max_buckets = SLICES_PER_PARTITION * get_shuffle_partitions(rows)
    hot_keys_df = broadcast(
        rows.filter(keys_not_null)
        .groupBy(*join_keys)
        .agg(
            expr(f"least(ceil(count(*) / {rows_per_slice}), {max_buckets}) AS _slices")
        )
        .filter("_slices > 1")
        .orderBy(desc("_slices"), *join_keys)
        .limit(MAX_HOT_KEYS)
    )
    num_buckets = expr("coalesce(_slices, 1)")
    row_hash = xxhash64(*_as_list(spread_by))
    salted_df = rows.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", when(keys_not_null, pmod(row_hash, num_buckets)).otherwise(row_hash)
    )
    replicated_df = lookup_df.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt", "_slices"
    )


def join_in_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    *,
    left_keys: DataFrame,
    spread_left_by: Names,
    spread_right_by: Names,
    pairs_per_tile: int,
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides, using two-dimensional salting.

    Each hot key is split into a grid of tiles, sized by the product of its left and right row
    counts. Left rows are hashed to a grid row and right rows to a grid column, so every pair is
    joined in exactly one tile. Left counts come from ``left_keys``, a cheap DataFrame with the
    same key distribution, so ``left_df`` is evaluated only once.
    """
    max_tiles = SLICES_PER_PARTITION * get_shuffle_partitions(left_df)
    grid_sizes_df = broadcast(
        left_keys.selectExpr(key, "1D AS lefts", "0D AS rights")
        .union(right_df.selectExpr(key, "0D", "1D"))
        .groupBy(key)
        .agg(expr("sum(lefts) AS lefts"), expr("sum(rights) AS rights"))
        .filter(f"lefts * rights > {pairs_per_tile}")
        .orderBy(expr("lefts * rights").desc(), key)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "*", f"least(ceil(lefts * rights / {pairs_per_tile}), {max_tiles}) AS tiles"
        )
        .selectExpr("*", "least(ceil(sqrt(tiles * lefts / rights)), tiles) AS _rows")
        .selectExpr(key, "_rows", "ceil(tiles / _rows) AS _columns")
    )

    def assign_tiles(
        df: DataFrame, spread_by: Names, salt_col: str, replica_col: str
    ) -> DataFrame:
        salt = pmod(xxhash64(*_as_list(spread_by)), expr(f"coalesce({salt_col}s, 1)"))
        replica_id = expr(
            f"explode(sequence(0L, coalesce({replica_col}s, 1) - 1)) AS {replica_col}"
        )
        return df.join(grid_sizes_df, key, "left").select(
            *df.columns, salt.alias(salt_col), replica_id
        )

    tile_keys = [key, "_row", "_column"]
    return (
        assign_tiles(left_df, spread_left_by, "_row", "_column")
        .repartition(get_shuffle_partitions(left_df), *tile_keys)
        .join(assign_tiles(right_df, spread_right_by, "_column", "_row"), tile_keys)
        .drop("_row", "_column")
    )


def _get_sql_conf(rows: DataFrame):
    """Return the session's SQLConf, which parses sizes such as "10MB" into byte counts."""
    return rows.sparkSession._jsparkSession.sessionState().conf()


def _as_list(cols: Names) -> list:
    return [cols] if isinstance(cols, str) else list(cols)
