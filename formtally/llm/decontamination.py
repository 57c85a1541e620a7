"""Detect benchmark contamination in training documents by winnowing, using only DataFrame functions.

Both sides keep the minimum k-gram hash of each sliding window as a *fingerprint* (Schleimer,
Wilkerson and Aiken, 2003). Identical windows have identical fingerprints, so joining on them finds
every shared span of at least one window, using fewer than a third of a document's positions. Each
candidate match is then expanded to the full windows around it, which are verified word for word.

An item shorter than a window is treated as a single window and fingerprinted at a *scale* that fits
it: half the window, a quarter, and so on. All scales are computed in one pass over the documents.
"""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    split,
    translate,
)

from formtally.llm.corpus import add_surrogate_key, text_or_empty, exclude_by_key
from formtally.llm.scratch import store
from formtally.llm.spans import collect_merged_spans
from formtally.operators.skew import join_lookup

WINDOW_WORDS = 10

# Words consist of ASCII letters, digits and any non-ASCII characters.
SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# Benchmark fingerprints are hashed into at most this many slots, which are broadcast to
# prefilter document fingerprints without a shuffle.
PREFILTER_SLOTS = 1 << 22


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Match documents against a benchmark of ``item_id, text`` rows.

    Returns ``doc_id, n_words, spans, items`` for every document. Matching ignores ASCII punctuation
    and ASCII case. ``spans`` holds the maximal ``start, end`` word ranges covered by any
    ``window_size`` consecutive words of an item, and ``items`` holds the sorted, distinct ids of
    those items. Both are empty for clean, null or empty text. An item with no words matches nothing,
    and an item with a null id produces spans but is omitted from ``items``.
    """
    corpus = add_surrogate_key(docs)
    windows = _build_benchmark_windows(benchmark, window_size)
    fingerprints = store(_prefilter_fingerprints(corpus, windows, window_size))
    matches = store(_find_window_matches(fingerprints, windows))
    phrases = matches.select("key", "phrase").distinct()
    items = (
        join_lookup(
            phrases, windows.select("phrase", "item_id"), "phrase", spread_by="key"
        )
        .groupBy("key")
        .agg(expr("sort_array(collect_set(item_id)) AS items"))
    )
    return (
        fingerprints.filter(f"start = 0 AND scale = {window_size}")
        .join(collect_merged_spans(matches), "key", "left")
        .join(items, "key", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(spans, array()) AS spans",
            "coalesce(items, array()) AS items",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents for which ``find_contamination`` reports no spans."""
    corpus = add_surrogate_key(docs)
    windows = _build_benchmark_windows(benchmark, window_size)
    matches = _find_window_matches(
        store(_prefilter_fingerprints(corpus, windows, window_size)), windows
    )
    return exclude_by_key(corpus, matches.select("key").distinct())


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each item's distinct windows as ``item_id, phrase, length, scale, fingerprint``."""
    scales = [window_size >> level for level in range(window_size.bit_length())]
    windows = (
        benchmark.select("item_id", _tokenize(text_or_empty()))
        .select(
            "item_id",
            "words",
            _explode_starts(
                f"sequence(1, greatest(size(words) - {window_size} + 1, 1))"
            ),
        )
        .selectExpr("item_id", f"slice(words, start, {window_size}) AS words")
        .filter("size(words) > 0")
    )

    def build_fingerprint_expr(scale: int) -> str:
        hashes = ", ".join(
            _ngram_hash_expr(str(start), scale)
            for start in range(_ngrams_per_window(scale))
        )
        return f"struct({scale} AS scale, array_min(array({hashes})) AS fingerprint)"

    when_clauses = " ".join(
        f"WHEN size(words) >= {scale} THEN {build_fingerprint_expr(scale)}"
        for scale in scales
    )
    return store(
        windows.selectExpr(
            "item_id",
            "array_join(words, ' ') AS phrase",
            "size(words) AS length",
            f"inline(array(CASE {when_clauses} END))",
        ).distinct()
    )


def _prefilter_fingerprints(
    corpus: DataFrame, windows: DataFrame, window_size: int
) -> DataFrame:
    """Return the document fingerprints that pass the prefilter, with ``context`` for verification.

    A document's first fingerprint is always kept so that its ``n_words`` can be reported.
    """
    scales = {
        window_size,
        *(row.scale for row in windows.select("scale").distinct().collect()),
    }
    slot = expr(f"pmod(fingerprint, {PREFILTER_SLOTS})")
    benchmark_slots = broadcast(windows.select(slot.alias("slot")).distinct())
    return (
        winnow(corpus.select("key", "doc_id", _tokenize(col("text"))), sorted(scales))
        .join(benchmark_slots, slot == col("slot"), "left")
        .filter("start = 0 OR slot IS NOT NULL")
        .selectExpr(
            "* EXCEPT (words, slot)",
            "bigint(size(words)) AS n_words",
            f"IF(slot IS NULL, NULL, slice(words, start + 1, shifts + {window_size - 1})) AS context",
        )
    )


def _find_window_matches(fingerprints: DataFrame, windows: DataFrame) -> DataFrame:
    """Return at least one ``key, start, end, phrase`` row per occurrence of a benchmark window.

    The benchmark side of each join is deduplicated and materialized, so phrases shared by many items
    cause no join fan-out. Phrases shared by many documents are salted unless that side is small.
    """
    lengths = store(windows.select("scale", "fingerprint", "length").distinct())
    phrases = store(windows.select("phrase", "length").distinct())
    prefilter_hits = fingerprints.filter("context IS NOT NULL")
    salt_columns = ["key", "start"]
    candidates = (
        join_lookup(
            prefilter_hits, lengths, ["scale", "fingerprint"], spread_by=salt_columns
        )
        .selectExpr("*", "explode(sequence(0, shifts - 1)) AS shift")
        .selectExpr(
            "key",
            "start + shift AS start",
            "array_join(slice(context, shift + 1, length), ' ') AS phrase",
        )
    )
    matches = join_lookup(candidates, phrases, "phrase", spread_by=salt_columns)
    return matches.selectExpr("key", "start", "start + length AS end", "phrase")


def winnow(df: DataFrame, scales: Sequence[int]) -> DataFrame:
    """Explode each row into one row per ``fingerprint`` of its ``words`` at each window ``scale``.

    A fingerprint is emitted at the ``start`` of the first window that has it, and again whenever
    its source n-gram leaves the window, so it represents at most ``shifts`` windows. Every input row
    produces a row at start 0, even if it has too few words to fill a window.
    """

    def build_case_expr(expr_for_scale: Callable[[int], object]) -> str:
        return f"CASE scale {' '.join(f'WHEN {s} THEN {expr_for_scale(s)}' for s in scales)} END"

    def build_hashes_expr(scale: int) -> str:
        return f"transform(words, (word, i) -> {_ngram_hash_expr('i', scale)})"

    def build_window_min_expr(scale: int) -> str:
        next_hashes = ", ".join(
            f"get(grams, i + {n})" for n in range(1, _ngrams_per_window(scale))
        )
        return (
            f"transform(grams, (gram, i) -> least(gram, {next_hashes}))"
            if next_hashes
            else "grams"
        )

    is_new = "i = 0 OR lowest[i] != lowest[i - 1] OR lowest[i] = grams[i - 1]"
    starts_expr = (
        f"filter(sequence(0, greatest(size(words) - scale, 0)), i -> {is_new})"
    )
    return (
        df.withColumn("scale", explode(lit(list(scales))))
        .selectExpr(
            "*",
            f"{build_case_expr(build_hashes_expr)} AS grams",
            f"{build_case_expr(_ngrams_per_window)} AS shifts",
        )
        .selectExpr("*", f"{build_case_expr(build_window_min_expr)} AS lowest")
        .selectExpr("*", f"{starts_expr} AS starts")
        .select(*df.columns, "scale", "shifts", "lowest", _explode_starts("starts"))
        .selectExpr("* EXCEPT (lowest)", "get(lowest, start) AS fingerprint")
    )


def _tokenize(text: Column) -> Column:
    spaces = " " * len(SEPARATORS)
    normalized = translate(
        text, string.ascii_uppercase + SEPARATORS, string.ascii_lowercase + spaces
    )
    return array_remove(split(normalized, " "), "").alias("words")


def _explode_starts(starts_expr: str) -> Column:
    """Explode an array of start positions into a ``start`` column.

    Uses ``explode_outer`` because plain ``explode`` makes the optimizer add a size filter that
    evaluates the array a second time.
    """
    return explode_outer(expr(starts_expr)).alias("start")


def _ngram_size(scale: int) -> int:
    return (scale + 1) // 2


def _ngrams_per_window(scale: int) -> int:
    return scale - _ngram_size(scale) + 1


def _ngram_hash_expr(start_expr: str, scale: int) -> str:
    word_exprs = (f"get(words, {start_expr} + {n})" for n in range(_ngram_size(scale)))
    return f"xxhash64({', '.join(word_exprs)})"
