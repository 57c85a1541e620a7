"""Detect and collapse consecutively repeated word sequences within documents.

A *run* is a span of words with a minimal ``period``, such that words that far apart are equal. It
covers at least two periods and cannot be extended in either direction. Words are delimited by ASCII
whitespace and compared exactly. Runs may overlap or be nested in runs with a longer period.

Runs never cross document boundaries, so there is no shuffle. The suffixes of all documents in a
batch are sorted together, and ``suffix_classes`` finds the runs among them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from formtally.llm.batches import map_batches
from formtally.llm.corpus import text_or_empty
from formtally.llm.hashing import split_words
from formtally.llm.suffix_classes import find_maximal_runs

MIN_WORDS = 12

_RUN_FIELDS = ("start", "length", "period")
_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "n_dropped long, collapsed string"
)

# Sorting is fastest when a batch's arrays fit in the CPU cache.
_BATCH_BYTES = 1 << 19


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``doc_id, n_words, runs, n_dropped, collapsed`` for each input row.

    ``runs`` lists the runs with a ``length`` of at least ``min_words``, sorted by ``start`` and
    then ``period``. Word positions are zero-based. ``collapsed`` is the words joined by single
    spaces, excluding the ``n_dropped`` words that fall within a run after its first period.

    Null or blank text has no words, no runs and an empty ``collapsed``. Rows are processed
    independently, regardless of their IDs. Memory use is linear in the length of the longest text.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    return map_batches(
        texts, partial(_find_runs_in_batch, min_words), _SCHEMA, _BATCH_BYTES
    )


def with_longest_run(runs_df: DataFrame) -> DataFrame:
    """Add the ``start, length, period`` of each document's longest run, or nulls if it has none.

    Ties are broken by earliest start and then shortest period. ``exponent_milli`` is
    ``1000 * length / period``, rounded down.
    """
    keyed_runs = (
        "transform(runs, run -> struct(-run.length, run.start, run.period, run))"
    )
    return (
        runs_df.withColumn("longest", expr(f"array_min({keyed_runs}).run"))
        .select(*runs_df.columns, "longest.*")
        .withColumn("exponent_milli", expr("1000 * length DIV period"))
    )


def _find_runs_in_batch(min_words: int, batch: pa.RecordBatch) -> Iterator[list]:
    words, offsets = split_words(batch["text"])
    row_ids = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
    raw_runs = find_maximal_runs(
        row_ids * len(words.dictionary) + words.indices.to_numpy(), min_words
    )
    starts, periods, lengths = np.array(raw_runs, np.int64).reshape(-1, 3).T
    relative_starts = starts - offsets[row_ids[starts]]
    runs = pa.StructArray.from_arrays([relative_starts, lengths, periods], _RUN_FIELDS)

    bincount = partial(np.bincount, minlength=len(row_ids) + 1)
    kept_indices = np.flatnonzero(
        np.cumsum(bincount(starts + periods) - bincount(starts + lengths))[:-1] == 0
    )
    kept_offsets = np.searchsorted(kept_indices, offsets)
    kept_words = words.take(kept_indices).dictionary_decode().cast(pa.string())
    yield [
        batch["doc_id"],
        np.diff(offsets),
        pa.ListArray.from_arrays(np.searchsorted(starts, offsets), runs),
        np.diff(offsets - kept_offsets),
        pc.binary_join(pa.ListArray.from_arrays(kept_offsets, kept_words), " "),
    ]
