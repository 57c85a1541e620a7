"""Rank the suffixes of a corpus by prefix doubling (Manber and Myers, 1993).

A suffix's rank identifies one of its prefixes. Each pass pairs that rank with the rank of the
suffix at an increasing offset, then sorts the pairs to rank prefixes twice as long. A suffix drops
out as soon as its rank is unique or its offsets are exhausted.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from formtally.llm.scratch import Scratch
from formtally.operators.skew import MAX_HOT_KEYS, ROWS_PER_SLICE

# Upper bound on the number of passes for any prefix length.
MOST_PASSES = 64


def find_tied_suffixes(suffixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``key, position, prefix, ties, shared`` for suffixes still tied after their last pass.

    ``suffixes`` contains the text's ``key``, a ``position`` in it, a numeric ``rank`` for the first
    symbol, and the ``offsets`` of the partner suffix for each pass. Equal prefixes get the same
    ``prefix`` id. ``ties`` counts the suffixes starting with that prefix, including longer ones,
    and ``shared`` is true if they come from multiple texts. The result is backed by ``scratch``.
    """
    pairs = scratch.store(suffixes)
    key_cols = ["rank"]
    pass_results = []
    while True:
        ranked = _rerank(pairs, key_cols, scratch)
        scratch.discard(pairs)
        prefix_expr = f"rank * {MOST_PASSES} + {len(pass_results)} AS prefix"
        finished = ranked.filter("size(offsets) = 0")
        pass_results.append(
            finished.selectExpr("key", "position", prefix_expr, "ties", "shared")
        )
        unfinished = ranked.filter("size(offsets) > 0")
        if unfinished.isEmpty():
            return reduce(DataFrame.unionByName, pass_results)
        pairs = scratch.store(_with_next_rank(unfinished, ranked))
        key_cols = ["rank", "offset", "partner_rank"]


def with_ranks(pairs: DataFrame, ranks: DataFrame, key_cols: list[str]) -> DataFrame:
    """Join each suffix to its pair's row in ``ranks``, where ``ties`` is the pair's suffix count.

    Hot keys use a broadcast join, so their suffixes are never shuffled into a single task. Fewer
    than ``MAX_HOT_KEYS`` pairs can exceed the threshold, which bounds the broadcast size.
    """
    threshold = max(ROWS_PER_SLICE, pairs.count() // MAX_HOT_KEYS)
    hot_ranks = broadcast(ranks.filter(f"ties > {threshold}"))
    cold_pairs = pairs.join(hot_ranks, key_cols, "left_anti")
    return cold_pairs.join(ranks, key_cols).unionByName(pairs.join(hot_ranks, key_cols))


def _rerank(pairs: DataFrame, key_cols: list[str], scratch: Scratch) -> DataFrame:
    """Drop suffixes with a unique pair and rank the rest by the sort order of their pairs.

    Pairs are aggregated first, so only distinct pairs are sorted.
    """
    ranks = scratch.store(
        pairs.groupBy(*key_cols)
        .agg(expr("count(*) AS ties"), expr("min(key) < max(key) AS shared"))
        .filter("ties > 1")
        .orderBy(*key_cols)
        .withColumn("place", monotonically_increasing_id())
    )
    columns = "key", "position", "offsets", "place AS rank", "ties", "shared"
    ranked = scratch.store(with_ranks(pairs, ranks, key_cols).selectExpr(*columns))
    scratch.discard(ranks)
    return ranked


def _with_next_rank(unfinished: DataFrame, ranked: DataFrame) -> DataFrame:
    """Join the rank at the next offset. Suffixes with no partner left are unique and drop out."""
    partners = ranked.selectExpr("key", "position AS partner", "rank AS partner_rank")
    return (
        unfinished.selectExpr(
            "key",
            "position",
            "rank",
            "offsets[0] AS offset",
            "position + offsets[0] AS partner",
            f"slice(offsets, 2, {MOST_PASSES}) AS offsets",
        )
        .join(partners, ["key", "partner"])
        .drop("partner")
    )
