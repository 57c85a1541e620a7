"""Line-level document cleaning and quality filtering, using only built-in SQL functions.

Lines that violate a rule are removed first. Each document is then accepted or rejected based on
the fraction of characters removed and on two metrics of the original text. All operations are
row-local, so there is no shuffle. Words are delimited by ASCII whitespace.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    expr,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from formtally.llm.corpus import text_or_empty

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

# Patterns for menu separators and for lines that consist of a single menu entry.
SEPARATOR = r" [|>»›·•] "
MENU_ENTRY = (
    r"(?i)^\W*(home|menu|next|previous|back to top|read more|skip to (main )?content"
    r"|(log|sign) ?(in|out|up)|contact us|about us|share( this)?)\W*$"
)

# Common phrases in legal and technical notices.
NOTICE = (
    r"(?i)all rights reserved|licensed under|spdx-license|copyright (\(c\)|\d{4})|©|lorem ipsum"
    r"|privacy policy|terms of (use|service)|(use|uses|accept) cookies|cookie policy"
    r"|enable javascript|subscribe to our"
)

# Sentence terminators for Chinese and Japanese, the Indic scripts, Arabic and Urdu, Armenian,
# Ethiopic, Burmese, Khmer, Tibetan, Mongolian, Canadian syllabics and Ol Chiki.
TERMINATORS = "。．｡！？।॥؟۔։።፧။។៕།᠃᙮᱾"

# Patterns for sentence endings and stray punctuation. Java checks the characters in a class one
# at a time, so a single range check first rejects everything below the lowest terminator.
SENTENCE_END = (
    rf"""[.!?…]["'”’»)]*(\s|$)|[{min(TERMINATORS)}-\uffff](?<=[{TERMINATORS}])"""
)
STRAY_PUNCTUATION = r"[#*$%&|<>^~]|[!?](?=[!?])"

RULES = ("navigation", "boilerplate", "punctuation")
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class CleaningThresholds:
    """Thresholds for the line rules and the document filter. Lengths are in characters."""

    longest_menu_entry: int = 30
    longest_notice: int = 200
    most_stray_percent: int = 5
    most_lost_percent: int = 40
    fewest_words: int = 50
    most_repeat_percent: int = 50


def clean_documents(
    docs: DataFrame, thresholds: CleaningThresholds = CleaningThresholds()
) -> DataFrame:
    """Return one row per input row with its text metrics, ``clean_text`` and filter result.

    * ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and
      ``SYMBOL`` matches.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by a trigram that occurs more than once.
    * ``base_failed``: whether the text has too few words or too many repeated words.
    * ``n_lines``: number of non-blank lines. ``n_navigation`` etc. count them by first violation.
    * ``clean_text``: the lines that pass every rule.
    * ``lost_share``: fraction of characters in the lines that were removed.
    * ``kept``: whether the base checks and the removal threshold pass. Thresholds are inclusive.

    Null or blank text has 0 for every metric and is not kept.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD))
    classified_lines = transform("lines", lambda line: _classify_line(line, thresholds))
    valid_lines = expr(
        "transform(filter(judged, line -> line.rule IS NULL), line -> line.text)"
    )
    metrics = struct(
        expr("bigint(size(words)) AS n_words"),
        expr("bigint(length(array_join(words, ''))) AS word_chars"),
        regexp_count("text", lit(SYMBOL)).cast("long").alias("n_symbols"),
        expr("bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines"),
        _count_repeated_words().alias("n_repeat_words"),
        expr("bigint(size(lines)) AS n_lines"),
        *(
            expr(
                f"bigint(size(filter(judged, line -> line.rule = '{rule}'))) AS n_{rule}"
            )
            for rule in RULES
        ),
        expr("bigint(length(array_join(lines, ''))) AS line_chars"),
        expr("bigint(length(array_join(passed, ''))) AS passed_chars"),
        array_join("passed", "\n").alias("clean_text"),
    )
    # The generator blocks predicate pushdown. Pushing a caller's filter further down would inline
    # the text splitting into every lambda that uses it, making runtime quadratic in text length.
    metrics_df = (
        docs.select("doc_id", text_or_empty())
        .withColumns(
            {"words": regexp_extract_all("text", lit(WORD), 0), "lines": lines}
        )
        .withColumns({"windows": _sorted_window_hashes(), "judged": classified_lines})
        .withColumn("passed", valid_lines)
        .select("doc_id", inline(array(metrics)))
    )
    base_failed = expr(
        f"n_words < {thresholds.fewest_words} "
        f"OR 100 * n_repeat_words > {thresholds.most_repeat_percent} * n_words"
    )
    removed_chars = expr("line_chars - passed_chars")
    total_chars = col("line_chars")
    return metrics_df.withColumns(
        {
            "lost_share": removed_chars / greatest(total_chars, lit(1)),
            "base_failed": base_failed,
            "kept": ~base_failed
            & (100 * removed_chars <= thresholds.most_lost_percent * total_chars),
        }
    ).drop("line_chars", "passed_chars")


def first_violated_rule(
    line: Column, thresholds: CleaningThresholds = CleaningThresholds()
) -> Column:
    """Return the first rule in ``RULES`` that the line violates, or null if there is none.

    * ``navigation``: the line is a list of three or more short menu entries, or one common entry.
    * ``boilerplate``: the line is short and contains a ``NOTICE`` phrase.
    * ``punctuation``: the line has no sentence ending, or too much stray punctuation.
    """
    line_length = length(line).cast("long")
    n_separators = regexp_count(line, lit(SEPARATOR))
    is_menu = n_separators >= greatest(
        lit(2), line_length / thresholds.longest_menu_entry - 1
    )
    is_menu_entry = (line_length <= thresholds.longest_menu_entry) & line.rlike(
        MENU_ENTRY
    )
    n_stray_marks = regexp_count(line, lit(STRAY_PUNCTUATION)).cast("long")
    is_noisy = 100 * n_stray_marks > thresholds.most_stray_percent * line_length
    return (
        when(is_menu | is_menu_entry, "navigation")
        .when(
            (line_length <= thresholds.longest_notice) & line.rlike(NOTICE),
            "boilerplate",
        )
        .when(~line.rlike(SENTENCE_END) | is_noisy, "punctuation")
    )


def _classify_line(line: Column, thresholds: CleaningThresholds) -> Column:
    return struct(
        line.alias("text"), first_violated_rule(line, thresholds).alias("rule")
    )


def _sorted_window_hashes() -> Column:
    """Return the 64-bit ``hash`` and ``start`` of each window of ``words``, sorted by hash."""
    window_words = ", ".join(f"words[i + {n}]" for n in range(REPEAT_WINDOW))
    windows = (
        f"transform(sequence(0, size(words) - {REPEAT_WINDOW}), "
        f"i -> struct(xxhash64({window_words}) AS hash, i AS start))"
    )
    return expr(f"IF(size(words) < {REPEAT_WINDOW}, array(), sort_array({windows}))")


def _count_repeated_words() -> Column:
    repeated_windows = (
        "filter(windows, (window, i) -> "
        "window.hash IN (get(windows, i - 1).hash, get(windows, i + 1).hash))"
    )
    to_positions = (
        f"window -> sequence(window.start, window.start + {REPEAT_WINDOW - 1})"
    )
    return expr(
        f"bigint(size(array_distinct(flatten(transform({repeated_windows}, {to_positions})))))"
    )
