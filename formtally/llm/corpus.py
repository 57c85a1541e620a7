"""Read a corpus and assign unique keys to its documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    crc32,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from formtally.llm.scratch import Scratch, store
from formtally.operators.skew import estimated_bytes

# Tables up to this size have only a few row groups, so scanning them leaves most cores idle.
SMALL_TABLE_BYTES = 24 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if it is too small for the scan to use all cores."""
    df = read_table(spark, data_dir, name)
    if estimated_bytes(df) > SMALL_TABLE_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, keeping the column name."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def assign_fold(num_folds: int) -> Column:
    """Assign a deterministic fold by hashing ``doc_id``. Null ids get a null fold."""
    return crc32(col("doc_id").cast("string")) % num_folds


def add_surrogate_key(docs: DataFrame) -> DataFrame:
    """Add a unique key, returning ``key, doc_id, text, row`` with the original columns in ``row``.

    Keys follow ``doc_id`` order, with nulls last. If all ids are non-null and unique, they are used
    as the keys. Only otherwise is the corpus materialized, so that the generated keys are stable.
    """
    df = docs.select(
        col("doc_id").cast("long"), text_or_empty(), struct("*").alias("row")
    )
    row_count, distinct_id_count = docs.agg(
        count("*"), count_distinct("doc_id")
    ).first()
    if row_count == distinct_id_count:
        return df.select(col("doc_id").alias("key"), "*")
    row_id = monotonically_increasing_id()
    with Scratch() as scratch:
        # The initial key is a tiebreaker that lets the sort split duplicate rows across partitions.
        indexed_df = scratch.store(df.select(row_id.alias("key"), "*"))
        sorted_df = indexed_df.orderBy(
            asc_nulls_last("doc_id"), xxhash64("text"), "key"
        )
        return store(sorted_df.withColumn("key", row_id))


def exclude_by_key(corpus: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``add_surrogate_key`` output with ``excluded_keys`` and return the original rows."""
    return corpus.join(store(excluded_keys.select("key")), "key", "left_anti").select(
        "row.*"
    )


def apply_text_updates(corpus: DataFrame, new_text: Column) -> DataFrame:
    """Return each document's original ``row``, replacing its text where ``new_text`` is not null.

    If there is an ``n_chars`` column, it is recomputed for the updated rows.
    """
    row = col("row").withField("text", coalesce("new_text", "row.text"))
    if n_chars_type := dict(corpus.select("row.*").dtypes).get("n_chars"):
        length = F.length("new_text").cast(n_chars_type)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return (
        corpus.select("row", new_text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )
