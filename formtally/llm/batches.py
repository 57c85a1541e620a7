"""Apply Python functions to size-limited Arrow batches, and serialize numeric arrays as binary."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from formtally.operators.skew import get_shuffle_partitions

# A task's working memory is a small multiple of one batch, or of one text if that is larger.
BATCH_BYTES = 4 << 20

OUTPUT_ROWS = 4096

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``, keeping any lower existing limit."""
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[list]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields a list of columns per output batch."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def convert(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(columns, schema=arrow_schema)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(convert, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[list]],
    schema: str,
    max_batch_bytes: int = 2 * BATCH_BYTES,
) -> DataFrame:
    """Like ``map_partitions``, but apply ``func`` to one batch at a time.

    Batches over ``max_batch_bytes`` are first split in half recursively, to single rows if needed.
    """

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            if batch.nbytes > max_batch_bytes and (midpoint := batch.num_rows // 2):
                yield from convert([batch[:midpoint], batch[midpoint:]])
            else:
                yield from func(batch)

    return map_partitions(df, convert, schema)


def map_groups(
    df: DataFrame, key: str | list[str], func: Callable[[pa.Table], list], schema: str
) -> DataFrame:
    """Group by ``key`` and map each group to a list of columns. Group sizes must be bounded."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def convert(group: pa.Table) -> pa.Table:
        return pa.table(func(group), schema=arrow_schema)

    limit_arrow_batch_size(df.sparkSession)
    return df.groupBy(key).applyInArrow(convert, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], list],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``keys`` and map each pair of groups to a list of columns.

    Group sizes must be bounded. Groups are expensive, so they are spread over all shuffle partitions.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def convert(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return pa.table(func(left_table, right_table), schema=arrow_schema)

    # Re-alias the columns to avoid ambiguous references when both sides share a source table.
    aliased_dfs = (df.toDF(*df.columns) for df in (left_df, right_df))
    left_groups, right_groups = (
        df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)
        for df in aliased_dfs
    )
    limit_arrow_batch_size(left_df.sparkSession)
    return left_groups.cogroup(right_groups).applyInArrow(convert, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of row tuples to produce output tuples."""

    def convert(batches: Batches) -> Iterator[list]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for output_rows in batched(func(rows), OUTPUT_ROWS):
            yield list(map(list, zip(*output_rows)))

    return map_partitions(df, convert, schema)


def map_values(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Apply ``func`` to the values of ``columns`` in each row using an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def convert(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic, or the optimizer re-evaluates it for every filter on its result.
    return arrow_udf(convert, spark_type).asNondeterministic()(*columns)


def split_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return one binary value per slice ``values[bounds[i] : bounds[i + 1]]``, without copying."""
    offsets = (np.asarray(bounds) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def join_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a ``split_binary`` column into a flat numeric array and each row's bounds."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def split_varints(counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like ``split_binary``, but varint-encode mostly small counts (7 bits per byte, low first)."""
    byte_lengths = np.ones(len(counts), np.int8)
    for bits in range(7, int(counts.max(initial=0)).bit_length(), 7):
        byte_lengths += counts >= 1 << bits
    offsets = np.append(0, np.cumsum(byte_lengths, dtype=np.int64))
    data = np.zeros(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(counts):
        has_more = counts > 0x7F
        data[positions] = counts.astype(np.uint8) | has_more.view(np.uint8) << 7
        counts = counts[has_more] >> 7
        positions = positions[has_more] + 1
    return split_binary(data, offsets[bounds])


def join_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a ``split_varints`` column into a flat array of counts."""
    data, _ = join_binary(column, np.uint8)
    positions = np.flatnonzero(data <= 0x7F)
    counts = data[positions].astype(np.int64)
    active_indices = np.arange(len(positions))
    while (has_more := data[positions - 1] > 0x7F).any():
        positions = positions[has_more] - 1
        active_indices = active_indices[has_more]
        counts[active_indices] = counts[active_indices] << 7 | data[positions] & 0x7F
    return counts
