"""Merge overlapping text spans. A span's ``end`` is exclusive."""

from collections.abc import Iterable
from typing import AnyStr

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, desc, expr, lit

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def between(text: AnyStr, merged_spans: list[Span]) -> list[AnyStr]:
    """Return the substrings before, between and after the spans from ``merge_spans``."""
    starts = [0, *(end for _, end in merged_spans)]
    ends = [*(start for start, _ in merged_spans), len(text)]
    return [text[start:end] for start, end in zip(starts, ends)]


def with_merged_span_id(spans: DataFrame) -> DataFrame:
    """Add a ``stretch`` column with the id of the merged span for each ``key, start, end`` row.

    Spans contained in another span are redundant and are dropped. Each window partition holds
    only one document's spans.
    """
    window = Window.partitionBy("key").orderBy("start", desc("end"), *spans.columns)
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn("reached", coalesce(prev_max_end, lit(-1)))
        .filter("end > reached")
        .withColumn("stretch", count_if(expr("start > reached")).over(running_window))
        .drop("reached")
    )


def merge_span_rows(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per key. Takes and returns ``key, start, end`` rows."""
    return (
        with_merged_span_id(spans.select("key", "start", "end"))
        .groupBy("key", "stretch")
        .agg(expr("min(start) AS start"), expr("max(end) AS end"))
        .drop("stretch")
    )


def collect_merged_spans(spans: DataFrame) -> DataFrame:
    """Return ``key, spans``, with the output of ``merge_span_rows`` as a sorted array per text."""
    sorted_spans = expr("sort_array(collect_list(struct(start, end))) AS spans")
    return merge_span_rows(spans).groupBy("key").agg(sorted_spans)
