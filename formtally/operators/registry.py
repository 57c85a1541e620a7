"""Prepare the registry and match companies to it by taxpayer number (INN).

A *registry* here is any table with ``row_no`` (its row order), ``hash`` and a string ``inn``. A
*loaded* registry has a unique numeric ``inn``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    when,
)

from formtally.functions.rules import explode_matching_rules
from formtally.functions.text import is_blank, is_malformed_number, strict_number
from formtally.operators.skew import Names, fits_broadcast, join_in_tiles, join_lookup
from formtally.storage.workspace import materialize

# Maximum hash length that the registry table accepts, in characters.
MAX_HASH_LENGTH = 255

# Each (company, hash) pair expands to all of the company's filings, so keep pairs per task low.
PAIRS_PER_TILE = 500

# With up to this many entries per INN, the join fan-out is too small to justify a shuffle.
HOT_INN_THRESHOLD = 16


def with_inn_number(
    df: DataFrame, parser: Callable[[str], Column] = strict_number
) -> DataFrame:
    """Parse ``inn`` as a number and drop the rows where the result is null."""
    return df.withColumn("inn", parser("inn")).filter("inn IS NOT NULL")


def drop_blank_inns(registry: DataFrame) -> DataFrame:
    """Drop registry entries with a blank INN, such as holding companies."""
    return registry.filter(~is_blank("inn"))


def malformed_inns(registry: DataFrame) -> DataFrame:
    """Return the entries whose INN is neither blank nor numeric."""
    return registry.filter(is_malformed_number("inn"))


def has_loadable_hash() -> Column:
    """Check that ``hash`` is non-empty and fits the registry table. The result is never null."""
    return expr(f"coalesce(length(hash), 0) BETWEEN 1 AND {MAX_HASH_LENGTH}")


def all_hashes_are_integers() -> Column:
    """Return an aggregate checking that every ``hash`` is an integer. A missing hash fails it."""
    return bool_and(strict_number("hash").isNotNull())


def normalize_hash_if(condition: Column) -> Column:
    """Normalize ``hash`` (``007`` becomes ``7``) if ``condition`` holds; otherwise keep it."""
    return when(condition, strict_number("hash").cast("string")).otherwise(col("hash"))


def canonicalize_hashes(registry: DataFrame) -> DataFrame:
    """Replace null hashes with empty strings, and normalize the hashes if all are integers."""
    all_integers = registry.agg(all_hashes_are_integers()).scalar()
    return registry.withColumn(
        "hash", coalesce(normalize_hash_if(all_integers), lit(""))
    )


def last_entry_per_inn(registry: DataFrame) -> DataFrame:
    """Return ``inn, row_no, hash, entries``: each INN's last row in the file and its row count."""
    return (
        with_inn_number(registry)
        .groupBy("inn")
        .agg(
            expr("max(row_no) AS row_no"),
            expr("max_by(hash, row_no) AS hash"),
            expr("count(*) AS entries"),
        )
    )


def load_registry(registry: DataFrame) -> DataFrame:
    """Deduplicate by INN, keeping the first valid row in file order as ``inn, row_no, hash``."""
    return (
        with_inn_number(registry.filter(has_loadable_hash()))
        .groupBy("inn")
        .agg(expr("min(row_no) AS row_no"), expr("min_by(hash, row_no) AS hash"))
    )


def find_key_violations(registry: DataFrame) -> DataFrame:
    """Return ``row_no, rule, inn, first_row_no`` for each key constraint that a row violates."""
    parsed = registry.select(
        "row_no",
        expr("coalesce(length(hash), 0) AS hash_length"),
        is_blank("inn").alias("blank"),
        strict_number("inn").alias("inn"),
    )
    duplicate_inns = (
        parsed.groupBy("inn")
        .agg(expr("min(row_no) AS first_row_no"), expr("count(*) AS entries"))
        .filter("entries > 1")
    )
    rules = explode_matching_rules(
        blank_inn=col("blank"),
        bad_inn=expr("inn IS NULL AND NOT blank"),
        repeated_inn=expr("row_no > first_row_no"),
        missing_hash=expr("hash_length = 0"),
        long_hash=expr(f"hash_length > {MAX_HASH_LENGTH}"),
    )
    return (
        join_lookup(parsed, duplicate_inns, "inn", "left", spread_by="row_no")
        .select("row_no", rules, "inn", "first_row_no")
        .withColumn(
            "first_row_no", expr("IF(rule = 'repeated_inn', first_row_no, NULL)")
        )
    )


def registered_companies(
    companies: DataFrame,
    entries: DataFrame,
    parser: Callable[[str], Column] = strict_number,
) -> DataFrame:
    """Return the companies that match an entry, with their parsed INN and the entry's ``hash``.

    ``entries`` must have one row per INN. The result is materialized because downstream plans
    reuse it and their join strategy depends on its actual size.
    """
    parsed = with_inn_number(companies, parser)
    hashes = entries.select("inn", "hash")
    return materialize(join_lookup(parsed, hashes, "inn", spread_by="company_id"))


def distinct_entries(registry: DataFrame) -> DataFrame:
    """Return the distinct (parsed INN, hash) pairs. One INN may have several hashes."""
    return with_inn_number(registry).select("inn", "hash").distinct()


def find_hot_inns(registry: DataFrame) -> DataFrame:
    """Return each parsed ``inn`` with more than ``HOT_INN_THRESHOLD`` entries."""
    counts = with_inn_number(registry).groupBy("inn").count()
    return counts.filter(f"count > {HOT_INN_THRESHOLD}").select("inn")


def with_hash_arrays(companies: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the companies that may be registered, with their parsed ``inn`` and its ``hashes``.

    Wide rows joined to the result then need no extra shuffle to look up their registry hashes.
    ``hashes`` is null where ``join_registry_hashes`` is more efficient: for hot INNs, and for all
    rows if the registry is small enough to broadcast.
    """
    parsed = with_inn_number(companies)
    entries = distinct_entries(registry)
    if fits_broadcast(entries):
        return parsed.withColumn("hashes", lit(None).cast("array<string>"))
    hot_inns = find_hot_inns(registry)
    hash_arrays = (
        join_lookup(entries, hot_inns, "inn", "left_anti", spread_by="hash")
        .groupBy("inn")
        .agg(collect_list("hash").alias("hashes"))
        .unionByName(hot_inns, allowMissingColumns=True)
    )
    return join_lookup(parsed, hash_arrays, "inn", spread_by="company_id")


def join_registry_hashes(
    df: DataFrame, companies: DataFrame, registry: DataFrame, *, spread_by: Names
) -> DataFrame:
    """Join the given companies' rows to every registry ``hash`` for their parsed ``inn``.

    A placeholder INN has many companies and many hashes, so the join can fan out heavily. Run it
    last, after all per-company or per-name work, and never materialize or broadcast the result.
    """
    entries = distinct_entries(registry)
    if fits_broadcast(entries) and find_hot_inns(registry).isEmpty():
        return df.join(broadcast(entries), "inn")
    return join_in_tiles(
        df,
        entries,
        "inn",
        left_keys=with_inn_number(companies),
        spread_left_by=spread_by,
        spread_right_by="hash",
        pairs_per_tile=PAIRS_PER_TILE,
    )


def active_members(
    companies: DataFrame, row_counts: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return each distinct registered (hash, name, inn) among the companies that filed.

    ``row_counts`` is the result of ``count_rows_per_company``. Each member has ``company_count``,
    ``form_rows``, and the ``first_form`` rank and ``first_company_id`` of its first fact.
    """
    members = (
        with_inn_number(companies)
        .join(row_counts, "company_id")
        .groupBy("name", "inn")
        .agg(
            expr("count(*) AS company_count"),
            expr("sum(form_rows) AS form_rows"),
            expr("bigint(min(first_form)) AS first_form"),
            expr("min(struct(first_form, company_id)).company_id AS first_company_id"),
        )
    )
    return join_registry_hashes(members, companies, registry, spread_by="name")


def first_company_per_hash(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Select one company per hash by form precedence, breaking ties by lowest company id.

    ``candidates`` has ``company_id, name, inn, first_form``; ``entries`` has one hash per ``inn``.
    Pre-aggregating by INN before the join keeps a widely shared INN from becoming a hot key.
    """
    first_per_inn = candidates.groupBy("inn").agg(
        expr("min(struct(first_form, company_id, name, inn)) AS chosen"),
        expr("count(*) AS candidates"),
    )
    return (
        first_per_inn.join(entries.select("inn", "hash"), "inn")
        .groupBy("hash")
        .agg(
            expr("min(chosen) AS chosen"),
            expr("sum(candidates) AS candidates"),
            expr("count(*) - 1 AS dropped_inns"),
        )
        .selectExpr(
            "hash",
            "chosen.company_id",
            "chosen.name",
            "chosen.inn",
            "candidates",
            "dropped_inns",
        )
    )


def sole_company_per_hash(companies: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``hash, company_id, name, inn`` for the hashes that match exactly one company."""
    first_per_hash = first_company_per_hash(
        companies.withColumn("first_form", lit(0)), entries
    )
    return first_per_hash.filter("candidates = 1").select(
        "hash", "company_id", "name", "inn"
    )
