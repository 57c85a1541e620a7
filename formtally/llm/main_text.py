"""Main text extraction from web pages using the maximum-scoring subsequence.

Words get positive scores and tags negative ones, and a single linear scan finds the contiguous
region with the highest sum (Pasternack and Roth, 2009). Weights are learned from labelled pages.
If ``p`` is the fraction of a token type's occurrences that fall within content, a word scores ``p``
and a tag ``ln p``. Tags that are common in content carry almost no penalty, while tags that never
occur in it end the region.

A token's type is its name and its *zone* (see ``page_zones``). No text is removed before the scan.
An ``article`` or ``main`` element shifts the log-odds of tokens inside and outside it by a fixed
amount. It is not part of the token type, so pages labelled by it only train the other features.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, regexp_count, split

from formtally.llm.batches import map_rows, map_values
from formtally.llm.corpus import text_or_empty
from formtally.llm.html_tokens import BLOCKS, INLINE, Token, parse_page
from formtally.llm.page_zones import ZONES, get_element_contexts

# Prior probability of being content, per zone, as (prose tokens, layout tokens).
ZONE_PRIORS = {
    "story": (0.98, 0.9),
    "plain": (0.8, 0.02),
    "hinted": (0.5, 0.02),
    "furniture": (1e-6, 1e-6),
}
PRIOR_TOKENS = 2

# The cap on a token type's log-odds, and the offset for its position relative to the landmark.
MAX_LOG_ODDS = 6
LANDMARK_LOG_ODDS = {1: 9, 0: 0, -1: -13}

# Insets neither add to a region nor end it. Regions below the minimum score are discarded.
INSET_SCORE = 1e-9
LEAST_SCORE = 0.1

WORDS = ("word", "link word")
_PROSE_TOKENS = (INLINE - {"a", "img"}) | {
    "word",
    "p",
    "h1",
    "h2",
    "h3",
    "h4",
    "blockquote",
    "pre",
}
_GENERIC_TAG_MAP = {"article": "div", "main": "div"}


@dataclass(frozen=True)
class TokenWeights:
    """Token weights derived from labelled ``(content, total)`` counts per ``(zone, name)``."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def table(self, side: int = 0) -> dict[tuple[str, str], float]:
        """Return the score per word or tag for each token type on the given side of a landmark."""
        names = [*WORDS, *BLOCKS, *INLINE, "other"]
        return {
            (zone, name): self._weight(zone, name, side)
            for zone in ZONES
            for name in names
        }

    def _weight(self, zone: str, name: str, side: int) -> float:
        if zone == "inset":
            return INSET_SCORE if name in WORDS else -INSET_SCORE
        prior_count = ZONE_PRIORS[zone][name not in _PROSE_TOKENS] * PRIOR_TOKENS
        n_content, n_total = self.counts.get(
            (zone, _GENERIC_TAG_MAP.get(name, name)), (0, 0)
        )
        n_non_content = n_total - n_content + PRIOR_TOKENS - prior_count
        log_odds = min(
            math.log((n_content + prior_count) / n_non_content), MAX_LOG_ODDS
        )
        if name in WORDS and zone == "furniture":
            return _sigmoid(log_odds + LANDMARK_LOG_ODDS[side])
        probability = _sigmoid(max(log_odds, -MAX_LOG_ODDS) + LANDMARK_LOG_ODDS[side])
        return probability if name in WORDS else math.log(probability)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Select pages with exactly one ``article`` element and label its span as content."""
    open_tag = lit(r"(?i)<article[\s>]")
    close_tag = lit(r"(?i)</article\s*>")
    return (
        pages.select(text_or_empty("html"))
        .filter(regexp_count("html", open_tag) == 1)
        .withColumn("content_start", length(split("html", open_tag, 2)[0]) + 1)
        .withColumn("content_end", length(split("html", close_tag, 2)[0]))
        .filter("content_end BETWEEN content_start AND length(html) - 1")
    )


def fit_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights from pages whose content is ``html[content_start : content_end]``.

    Rows containing nulls are skipped. One row per token type is collected to the driver, a few
    hundred at most.
    """
    training_df = labelled_pages.select(
        text_or_empty("html"), "content_start", "content_end"
    ).dropna()
    counts_df = (
        map_rows(
            training_df,
            _count_tokens,
            "zone string, name string, content long, total long",
        )
        .groupBy("zone", "name")
        .agg(F.sum("content"), F.sum("total"))
    )
    return TokenWeights({tuple(row[:2]): tuple(row[2:]) for row in counts_df.collect()})


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Boilerplate that interrupts the region is dropped. Null, empty and
    boilerplate-only pages produce an empty string. Ties between regions go to the first.
    """
    tables = {side: weights.table(side) for side in LANDMARK_LOG_ODDS}
    text = map_values(
        partial(_extract_page_text, tables), "string", text_or_empty("html")
    )
    return pages.withColumn("text", text)


def best_region(scores: Sequence[float]) -> range:
    """Return the index range of the maximum-sum subarray, which is empty if no sum is positive."""
    best = range(0)
    best_total = 0.0
    start = 0
    total = 0.0
    for position, score in enumerate(scores):
        if total <= 0:
            start, total = position, 0.0
        total += score
        if total > best_total:
            best = range(start, position + 1)
            best_total = total
    return best


def _extract_page_text(
    tables: Mapping[int, Mapping[tuple[str, str], float]], html: str
) -> str:
    page = parse_page(html)
    tokens = page.tokens
    contexts = get_element_contexts(page)
    zones = [contexts[token.element].zone for token in tokens]
    scores = [
        tables[contexts[token.element].side][zone, token.name] * _size(token)
        for zone, token in zip(zones, tokens)
    ]
    region = best_region(scores)
    if sum(scores[region.start : region.stop]) < LEAST_SCORE:
        return ""
    texts = _mask_boilerplate(tokens, zones, region)
    blocks = []
    for _, indices in groupby(range(len(tokens)), lambda i: tokens[i].name in BLOCKS):
        indices = list(indices)
        if indices[0] < region.stop and indices[-1] >= region.start:
            blocks.append(
                " ".join("".join(texts[indices[0] : indices[-1] + 1]).split())
            )
    return "\n\n".join(filter(None, blocks))


def _mask_boilerplate(
    tokens: list[Token], zones: list[str], region: range
) -> list[str]:
    """Return token texts, blanking insets and boilerplate between the region's content words."""
    content_indices = [
        i for i in region if tokens[i].words and zones[i] not in ("furniture", "inset")
    ]
    content_span = (
        range(content_indices[0], content_indices[-1]) if content_indices else range(0)
    )
    return [
        (
            ""
            if zone == "inset" or (zone == "furniture" and i in content_span)
            else token.text
        )
        for i, (token, zone) in enumerate(zip(tokens, zones))
    ]


def _count_tokens(pages: Iterator[tuple]) -> Iterator[tuple]:
    content_counts = Counter()
    total_counts = Counter()
    for html, start, end in pages:
        page = parse_page(html)
        contexts = get_element_contexts(page)
        for token in page.tokens:
            key = contexts[token.element].zone, _GENERIC_TAG_MAP.get(
                token.name, token.name
            )
            total_counts[key] += _size(token)
            if start <= token.offset < end:
                content_counts[key] += _size(token)
    return ((*key, content_counts[key], total_counts[key]) for key in total_counts)


def _sigmoid(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))


def _size(token: Token) -> int:
    return token.words if token.name in WORDS else 1
