"""Exact substring deduplication: remove every byte of a long substring that repeats in the corpus.

Ranking every byte position would shuffle about 20x the corpus size per pass, so the suffix array
is sparse: it holds only the *anchors* (see ``anchors``), about one position in sixty, ranked by
``prefix_doubling``. Windows with a unique anchor occur only once. For tied anchors, comparing the
*flanks* (the few bytes before and after the shared prefix) identifies duplicate windows exactly.

Large groups of ties are salted into slices. Each slice then emits its distinct windows, so that
duplicates split across slices are also detected.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, count, expr
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from formtally.llm.anchors import find_anchors
from formtally.llm.batches import join_binary, map_batches, map_rows
from formtally.llm.corpus import add_surrogate_key
from formtally.llm.prefix_doubling import find_tied_suffixes
from formtally.llm.scratch import Scratch, store
from formtally.llm.spans import merge_spans, collect_merged_spans
from formtally.operators.skew import get_shuffle_partitions

TIES_PER_SLICE = 4096


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 400, ties_per_slice: int = TIES_PER_SLICE
) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept, shares_passage`` per document, using UTF-8 bytes.

    ``spans`` are the maximal ``start, end`` byte ranges covered by substrings of ``length`` bytes
    that also occur at another position in any document. All occurrences are removed, including the
    first, so duplicate rows all lose their text. ``kept`` holds the remaining bytes; it is binary
    because a span may end mid-character. Null, empty and shorter texts have no spans.

    ``shares_passage`` flags documents with a suffix that remains tied with another document's. This
    is guaranteed if they share ``length`` bytes, likely at three quarters of that, and rare below a
    quarter, so it also flags most passages that are slightly too short to remove.
    """
    if length < 2:
        raise ValueError("a repeated string must be at least two bytes long")
    corpus = add_surrogate_key(docs).selectExpr("key", "doc_id", "binary(text) AS data")
    texts = corpus.filter(f"length(data) >= {length}").select("key", "data")
    schema = "key long, position int, rank long, offsets array<int>"
    with Scratch() as scratch:
        tied_suffixes = store(
            find_tied_suffixes(
                map_batches(texts, partial(_build_anchor_suffixes, length), schema),
                scratch,
            )
        )
    # The optimizer would infer this filter for the first join only. Adding it explicitly lets both
    # joins reuse one shuffle.
    corpus = corpus.filter("key IS NOT NULL")
    candidates = _compare_flanks(corpus, tied_suffixes, length, ties_per_slice)
    spans = collect_merged_spans(_find_duplicate_windows(candidates))
    shared_flags = tied_suffixes.filter("shared").select("key", "shared").distinct()
    return (
        corpus.join(spans, "key", "left")
        .join(shared_flags, "key", "left")
        .withColumn("spans", expr("coalesce(spans, array())"))
        .select(
            "doc_id",
            expr("bigint(length(data)) AS n_bytes"),
            "spans",
            _remove_spans().alias("kept"),
            expr("shared IS NOT NULL AS shares_passage"),
        )
    )


def _build_anchor_suffixes(length: int, batch: pa.RecordBatch) -> Iterator[list]:
    """Emit one row per anchor, with the 64-bit hash of its first phrase as the initial rank."""
    data, text_offsets = _get_batch_bytes(batch)
    anchors = find_anchors(data, text_offsets, length)
    phrases = map(slice, anchors.stops[:, 0].tolist(), anchors.stops[:, 1].tolist())
    phrase_hashes = np.fromiter(
        (xxh3_64_intdigest(data[phrase]) for phrase in phrases), np.uint64
    )
    doubling_offsets, list_offsets = anchors.doubling_offsets()
    yield [
        batch["key"].take(anchors.text),
        (anchors.stops[:, 0] - text_offsets[anchors.text]).astype(np.int32),
        phrase_hashes.view(np.int64),
        pa.ListArray.from_arrays(list_offsets, doubling_offsets),
    ]


def _compare_flanks(
    texts: DataFrame, tied_suffixes: DataFrame, length: int, ties_per_slice: int
) -> DataFrame:
    """Return duplicate window spans, plus rows with a ``digest`` to be checked across slices."""
    slices_expr = f"int(ceil(ties / {ties_per_slice})) AS slices"
    ties_by_text = (
        tied_suffixes.repartition("key")
        .groupBy("key")
        .agg(expr(f"collect_list(struct(position, prefix, {slices_expr})) AS tied"))
    )
    flanks = map_batches(
        texts.join(ties_by_text, "key"),
        partial(_extract_flanks, length),
        "prefix long, slices int, key long, start int, head int, windows int, flanks binary",
    )
    salted_flanks = (
        flanks.selectExpr("pmod(xxhash64(key, start), slices) AS slice", "*")
        .repartition(get_shuffle_partitions(texts), "prefix", "slice")
        .sortWithinPartitions("prefix", "slice")
    )
    schema = "key long, start int, end int, prefix long, digest binary"
    return map_rows(salted_flanks, partial(_compare_slices, length), schema)


def _extract_flanks(length: int, batch: pa.RecordBatch) -> Iterator[list]:
    """Extract the bytes covered by each tied anchor's windows, excluding the shared prefix."""
    data, text_offsets = _get_batch_bytes(batch)
    anchors = find_anchors(data, text_offsets, length)
    ties = batch["tied"].flatten()
    text_idx = batch["tied"].value_parent_indices().to_numpy()
    anchor_idx = np.searchsorted(
        anchors.stops[:, 0], text_offsets[text_idx] + ties.field("position").to_numpy()
    )
    has_windows = anchors.windows[anchor_idx] > 0
    ties = ties.filter(has_windows)
    text_idx = text_idx[has_windows]
    anchor_idx = anchor_idx[has_windows]
    first_window = anchors.first_window[anchor_idx]
    n_windows = anchors.windows[anchor_idx]
    prefix_start = anchors.stops[anchor_idx, 0]
    prefix_end = anchors.stops[anchor_idx, -1]
    flank_bounds = np.stack(
        [first_window, prefix_start, prefix_end, first_window + n_windows - 1 + length]
    ).tolist()
    yield [
        ties.field("prefix"),
        ties.field("slices"),
        batch["key"].take(text_idx),
        (first_window - text_offsets[text_idx]).astype(np.int32),
        (prefix_start - first_window).astype(np.int32),
        n_windows.astype(np.int32),
        [data[a:b] + data[c:d] for a, b, c, d in zip(*flank_bounds)],
    ]


def _compare_slices(length: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for (_, prefix, n_slices), ties in groupby(rows, itemgetter(0, 1, 2)):
        locations_by_variant = defaultdict(list)
        for row in ties:
            locations_by_variant[row[5:]].append(row[3:5])
        # If anchors have identical flanks, all of their windows are duplicates.
        for (_, n_windows, _), locations in locations_by_variant.items():
            if len(locations) > 1:
                yield from (
                    (key, start, start + n_windows - 1 + length, None, None)
                    for key, start in locations
                )
        if n_slices > 1 or (
            len(locations_by_variant) > 1
            and min(map(len, locations_by_variant.values())) == 1
        ):
            yield from _compare_windows(
                locations_by_variant, length, prefix if n_slices > 1 else None
            )


def _compare_windows(
    locations_by_variant: dict, length: int, sliced_prefix: int | None
) -> Iterator[tuple]:
    """Check anchors with unique flanks for duplicates, one window at a time."""
    digests = {variant: _window_digests(*variant) for variant in locations_by_variant}
    digest_counts = Counter(chain.from_iterable(digests.values()))
    unmatched_windows = {}
    for variant, locations in locations_by_variant.items():
        if len(locations) > 1:
            continue
        key, start = locations[0]
        duplicate_spans = []
        for pos, digest in enumerate(digests[variant], start):
            if digest_counts[digest] > 1:
                duplicate_spans.append((pos, pos + length))
            elif sliced_prefix is not None:
                unmatched_windows[digest] = key, pos, pos + length
        yield from ((key, *span, None, None) for span in merge_spans(duplicate_spans))
    if sliced_prefix is not None:
        null_span = None, None, None
        yield from (
            (*unmatched_windows.get(digest, null_span), sliced_prefix, digest)
            for digest in digest_counts
        )


def _window_digests(head_length: int, n_windows: int, flanks: bytes) -> list[bytes]:
    """Hash each window's head and tail, using the seed to encode the boundary between them."""
    size = len(flanks) - n_windows + 1
    return [
        xxh3_64_digest(flanks[pos : pos + size], head_length - pos)
        for pos in range(n_windows)
    ]


def _find_duplicate_windows(candidates: DataFrame) -> DataFrame:
    """Keep confirmed duplicate spans and windows that occur in more than one slice.

    A window has at most one row per slice, so its row count is a small fraction of its occurrences.
    """
    digest_window = Window.partitionBy(coalesce("prefix", "key"), "digest")
    return (
        candidates.withColumn("slices", count("*").over(digest_window))
        .filter("digest IS NULL OR (key IS NOT NULL AND slices > 1)")
        .select("key", "start", "end")
    )


def _remove_spans() -> Column:
    """Remove ``spans`` from ``data``, binding ``data`` once to avoid a full copy per segment."""
    starts = "concat(array(0), spans.end)"
    ends = "concat(spans.start, array(length(whole)))"
    segments = (
        f"zip_with({starts}, {ends}, (a, b) -> string(substring(whole, a + 1, b - a)))"
    )
    return expr(
        f"transform(array(data), whole -> binary(array_join({segments}, '')))[0]"
    )


def _get_batch_bytes(batch: pa.RecordBatch) -> tuple[bytes, np.ndarray]:
    data, offsets = join_binary(batch["data"], np.uint8)
    return data.tobytes(), offsets
