"""Diagnose mismatches between companies and registry entries joined on taxpayer number (INN)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull

from formtally.functions.rules import first_matching_rule
from formtally.functions.text import (
    is_blank,
    lenient_number,
    loses_zeros,
    strict_number,
)
from formtally.operators.forms import Forms, count_rows_per_company
from formtally.operators.registry import last_entry_per_inn, with_inn_number
from formtally.operators.skew import join_lookup

# Maximum INN length. Shorter INNs are compared as if left-padded with zeros.
INN_DIGITS = 12


def compare_conversions(companies: DataFrame) -> DataFrame:
    """Parse each company's INN both strictly and leniently."""
    status = first_matching_rule(
        ok=isnotnull("strict_inn"), blank=is_blank("inn"), otherwise="malformed"
    )
    return companies.withColumn("strict_inn", strict_number("inn")).select(
        "company_id",
        status.alias("status"),
        "strict_inn",
        lenient_number("inn").alias("lenient_inn"),
        loses_zeros("inn").alias("zeros_lost"),
    )


def match_status(companies: DataFrame, forms: Forms, registry: DataFrame) -> DataFrame:
    """Return counts and match status for each numeric INN in the company list or registry."""
    company_stats = (
        with_inn_number(companies)
        .join(count_rows_per_company(forms), "company_id", "left")
        .groupBy("inn")
        .agg(
            expr("count(*) AS company_count"),
            expr("count(DISTINCT name) AS name_count"),
            expr("sum(form_rows) AS form_rows"),
        )
    )
    registry_stats = (
        with_inn_number(registry)
        .groupBy("inn")
        .agg(
            expr("count(*) AS registry_rows"),
            expr("count(DISTINCT hash) AS hash_count"),
        )
    )
    count_columns = [
        "company_count",
        "name_count",
        "registry_rows",
        "hash_count",
        "form_rows",
    ]
    status = first_matching_rule(
        registry_only=expr("company_count = 0"),
        unregistered=expr("registry_rows = 0"),
        no_forms=expr("form_rows = 0"),
        otherwise="matched",
    )
    joined_df = company_stats.join(registry_stats, "inn", "full").fillna(
        0, count_columns
    )
    return joined_df.select("inn", *count_columns, status.alias("status"))


def change_impact(companies: DataFrame, forms: Forms, changes: DataFrame) -> DataFrame:
    """Return filing companies that enter or leave the sparse report, or change hash.

    ``changes`` has columns ``inn, old_hash, new_hash, action``, from an upsert or its change log.
    """
    effect = first_matching_rule(
        enters=isnull("old_hash"), leaves=isnull("new_hash"), otherwise="changes_hash"
    )
    parsed_df = with_inn_number(companies, lenient_number)
    return (
        join_lookup(
            parsed_df,
            changes.filter("action != 'unchanged'"),
            "inn",
            spread_by="company_id",
        )
        .join(count_rows_per_company(forms), "company_id")
        .select("company_id", "name", "inn", "old_hash", "new_hash", "form_rows")
        .withColumn("effect", effect)
    )


def typo_candidates(companies: DataFrame, registry: DataFrame) -> DataFrame:
    """Find registered INNs that differ by one digit from each unregistered company's INN.

    Two such INNs are equal once that digit is masked, so this uses an equi-join with at most ten
    INNs per join key instead of a cross join.
    """
    in_range = col("inn").between(0, 10**INN_DIGITS - 1)
    company_inns = (
        with_inn_number(companies).filter(in_range).select("company_id", "inn")
    )
    registered = last_entry_per_inn(registry).filter(in_range)
    inns = (
        company_inns.selectExpr("inn", "true AS taken")
        .distinct()
        .join(registered, "inn", "full")
    )
    masked_df = inns.select("*", _mask_each_digit())
    candidates = masked_df.filter("row_no IS NOT NULL").selectExpr(
        "digit_position",
        "mask",
        "inn AS candidate_inn",
        "hash",
        "taken IS NOT NULL AS taken",
    )
    near_matches = (
        masked_df.filter("row_no IS NULL")
        .select("digit_position", "mask", "inn")
        .join(candidates, ["digit_position", "mask"])
    )
    return join_lookup(
        company_inns, near_matches, "inn", spread_by="company_id"
    ).select("company_id", "candidate_inn", "inn", "digit_position", "hash", "taken")


def _mask_each_digit() -> Column:
    """Explode ``inn`` into ``digit_position, mask`` rows, each with that digit set to zero."""
    place_values = {
        position: 10 ** (INN_DIGITS - position) for position in range(1, INN_DIGITS + 1)
    }
    masks = (
        f"struct({position}L AS digit_position, inn - inn DIV {place}L % 10 * {place}L AS mask)"
        for position, place in place_values.items()
    )
    return expr(f"inline(array({', '.join(masks)}))")
