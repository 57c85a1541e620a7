"""Fuzzy-match companies to registry entries by name.

A name is a set of weighted words, from which match keys (*reduced forms*) are generated: the full
set, the set with one word removed, its top-weighted words, a single word, and the full set or a
single word with one character deleted. Each form retains a share of the name's weight. The
similarity of two names is the geometric mean of their shares for their best common form.

Each share depends on only one name, so the best entry for a form is the same for every company and
can be found by aggregation. A many-to-one join then finds the exact best entry for each company
without generating all pairs of names that share a word. The cost is linear in the text size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    col,
    count,
    expr,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    translate,
    when,
    xxhash64,
)

from formtally.functions.text import is_blank, strict_number
from formtally.operators.skew import get_shuffle_partitions, join_lookup
from formtally.storage.workspace import materialize

# Smoothing pseudocount added to each word's ``seen`` and ``kept`` counts.
PRIOR_COUNT = 10

# A form shared by differently spelled entries must cover at least this share of either name.
MIN_SHARE = 0.5


def tokenize_name(col_name: str) -> Column:
    """Split a name into sorted, distinct words, ignoring case, quotes and diacritics."""
    normalized = translate(regexp_replace(lower(col_name), r"\p{M}", ""), "ёй", "еи")
    words = regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)
    return sort_array(array_distinct(words))


def match_entries_by_name(companies: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each named company's best registry match as ``company_id, checkable, row_no, score``.

    ``checkable`` is true if a named entry has the company's INN, so the match can be evaluated
    against ground truth. Otherwise, INNs are only used as labels for learning the word weights.
    """
    company_names = _prepare_names(companies, "company_id").withColumn(
        "is_entry", lit(False)
    )
    entry_names = _prepare_names(registry, "row_no").withColumn("is_entry", lit(True))
    names = materialize(
        company_names.unionByName(entry_names.filter("inn IS NOT NULL"))
    )
    by_inn = (
        names.filter("is_entry")
        .groupBy("inn")
        .agg(expr("max_by(words, id) AS entry_words"))
    )
    labelled = join_lookup(
        names.filter("NOT is_entry"), by_inn, "inn", "left", spread_by="id"
    )

    weights = materialize(
        learn_word_weights(names, labelled.filter("entry_words IS NOT NULL"))
    )
    weighted = materialize(_with_weights(names, weights))
    best_entries = materialize(
        reduced_forms(weighted.filter("is_entry"))
        .groupBy("form")
        .agg(
            expr("max(share) AS entry_share"),
            expr("max_by(id, struct(share, id)) AS row_no"),
            expr("min(whole) = max(whole) AS distinctive"),
        )
    )
    company_forms = reduced_forms(weighted.filter("NOT is_entry"))
    best_matches = (
        join_lookup(company_forms, best_entries, "form", spread_by="id")
        .filter(f"distinctive OR greatest(share, entry_share) >= {MIN_SHARE}")
        .groupBy("id")
        .agg(
            expr(
                "max(struct(least(sqrt(share * entry_share), 1D) AS score, row_no)) AS best"
            )
        )
    )
    return labelled.join(best_matches, "id", "left").selectExpr(
        "id AS company_id",
        "entry_words IS NOT NULL AS checkable",
        "best.row_no",
        "best.score",
    )


def learn_word_weights(names: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``word, weight``, based on each word's IDF and its retention rate in matched names.

    ``pairs`` holds the ``words`` and ``entry_words`` of known matches. Words that often appear on
    only one side, such as branch suffixes and spelled-out legal forms, are down-weighted.
    """
    unique_names = names.select("words").distinct()
    usage = unique_names.selectExpr(
        "explode(words) AS word", "1 AS used", "0 AS seen", "0 AS kept"
    )
    pair_words = pairs.selectExpr(
        "explode(array_union(words, entry_words))", "0", "1", "0"
    )
    shared_words = pairs.selectExpr(
        "explode(array_intersect(words, entry_words))", "0", "0", "1"
    )
    idf = log1p(unique_names.agg(count("*")).scalar() / col("used"))
    retention_rate = expr(f"(kept + {PRIOR_COUNT}) / (seen + {PRIOR_COUNT})")
    return (
        usage.union(pair_words)
        .union(shared_words)
        .groupBy("word")
        .agg(
            *(F.sum(col_name).alias(col_name) for col_name in ("used", "seen", "kept"))
        )
        .select("word", F.pow(idf * retention_rate, 2).alias("weight"))
    )


def reduced_forms(names: DataFrame) -> DataFrame:
    """Generate ``id, whole, form, share`` from each name's ``terms``, sorted by descending weight.

    A form is the XOR of its word hashes, so removing or replacing a word takes constant time.
    ``whole`` is the form of the full name. Typos are tolerated in words of any length, but shorter
    words lose a larger fraction of their weight.
    """
    name_window = Window.partitionBy("id")
    running_window = name_window.orderBy("rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    terms = (
        names.repartition(get_shuffle_partitions(names), "id")
        .selectExpr("id", "posexplode(terms) AS (rank, term)")
        .selectExpr("id", "rank", "term.weight", "split(term.word, '') AS letters")
        .selectExpr("*", f"{_spelling(0)} AS written", f"{_spelling(-1)} AS moved_left")
        .withColumn("word", xxhash64("written"))
    )
    words = terms.withColumns(
        {
            "whole": bit_xor("word").over(name_window),
            "part": col("weight") / F.sum("weight").over(name_window),
            "heaviest": bit_xor("word").over(running_window),
            "heaviest_part": F.sum("weight").over(running_window)
            / F.sum("weight").over(name_window),
        }
    )
    return (
        _hash_letter_deletions(words)
        .selectExpr(
            "*", "whole ^ word AS others", "IF(place < 0, 0, part / length) AS lost"
        )
        .selectExpr(
            "id",
            "whole",
            """stack(4,
                spelling, part - lost,
                others ^ spelling, 1 - lost,
                IF(place < 0, others, 0), 1 - part,
                IF(place < 0, heaviest, 0), heaviest_part
            ) AS (form, share)""",
        )
        .filter("form != 0 AND share > 0")
    )


def _hash_letter_deletions(words: DataFrame) -> DataFrame:
    """Hash every single-character deletion of each word into ``spelling``.

    ``place`` is the deleted index, or -1 for the unmodified word. Each character is hashed with its
    index. The prefix keeps its indices and the suffix shifts left by one, so both hashes come from
    running XORs and the cost is linear in the word length.
    """
    running_window = Window.partitionBy("id", "rank").orderBy("place")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    char_hash = expr("IF(place < 0, 0, xxhash64(letter, place))")
    shifted_hash = expr("IF(place < 0, 0, xxhash64(letter, place - 1))")
    prefix_hash = bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        bit_xor(shifted_hash).over(running_window).bitwiseXOR(col("moved_left"))
    )
    deletion_hash = when(
        col("place") >= 0, xxhash64(prefix_hash.bitwiseXOR(suffix_hash))
    )
    return (
        words.withColumn("length", size("letters"))
        .selectExpr(
            "* EXCEPT (letters)",
            "posexplode(array_prepend(letters, '')) AS (at, letter)",
        )
        .withColumn("place", col("at") - 1)
        .withColumn("spelling", deletion_hash.otherwise(col("word")))
    )


def _spelling(shift: int) -> str:
    hashes = f"transform(letters, (letter, place) -> xxhash64(letter, place + {shift}))"
    return f"aggregate({hashes}, 0L, (spelling, hash) -> spelling ^ hash)"


def _prepare_names(df: DataFrame, id_col: str) -> DataFrame:
    return df.filter(~is_blank("name")).select(
        col(id_col).alias("id"),
        strict_number("inn").alias("inn"),
        tokenize_name("name").alias("words"),
    )


def _with_weights(names: DataFrame, weights: DataFrame) -> DataFrame:
    words = names.selectExpr("is_entry", "id", "explode(words) AS word")
    return (
        join_lookup(words, weights, "word", spread_by="id")
        .groupBy("is_entry", "id")
        .agg(expr("sort_array(collect_list(struct(weight, word)), false) AS terms"))
    )
