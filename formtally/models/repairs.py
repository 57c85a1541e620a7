"""Suggest taxpayer number (INN) corrections for companies that all reports silently drop."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from formtally.functions.text import lenient_number, strict_number
from formtally.models.names import match_entries_by_name
from formtally.operators.forms import union_all
from formtally.operators.registry import with_inn_number
from formtally.operators.skew import join_lookup
from formtally.registry.reconcile import typo_candidates

# Weight of each type of digit match, on the same scale as the name score. In a large registry,
# many INNs differ by one digit purely by chance.
DIGIT_EVIDENCE = {"leading_digits": 1.0, "one_digit": 0.5}

# Minimum combined evidence score for a suggestion.
MIN_EVIDENCE = 0.5


def suggest_inns(companies: DataFrame, registry: DataFrame) -> DataFrame:
    """Return ``company_id, suggested_inn, digit_evidence, name_score`` for unmatched companies.

    A registered INN is a candidate if it equals the leading digits of the company's INN, differs
    from it by one digit, or belongs to the best name match. The top-scoring candidate is suggested.
    """
    entries = with_inn_number(registry).select("row_no", "inn")
    registry_inns = entries.select("inn").distinct()
    parsed_inns = companies.select(
        "company_id",
        strict_number("inn").alias("inn"),
        lenient_number("inn").alias("leading"),
    )
    unmatched = join_lookup(
        parsed_inns, registry_inns, "inn", "left_anti", spread_by="company_id"
    )

    # Lenient parsing returns 0 for text without digits, so 0 is not a usable prefix.
    prefixes = unmatched.filter("leading != 0").selectExpr(
        "company_id", "leading AS inn"
    )
    by_prefix = join_lookup(
        prefixes, registry_inns, "inn", "left_semi", spread_by="company_id"
    )
    by_typo = typo_candidates(companies, registry).selectExpr(
        "company_id", "candidate_inn AS inn"
    )
    name_matches = match_entries_by_name(companies, registry).join(
        unmatched, "company_id", "left_semi"
    )
    by_name = join_lookup(name_matches, entries, "row_no", spread_by="company_id")
    candidates = union_all(
        [
            by_prefix.withColumn("digit_evidence", lit("leading_digits")),
            by_typo.withColumn("digit_evidence", lit("one_digit")),
            by_name.select("company_id", "inn", "score"),
        ]
    )

    weights = " ".join(
        f"WHEN '{kind}' THEN {weight}" for kind, weight in DIGIT_EVIDENCE.items()
    )
    return (
        candidates.groupBy("company_id", col("inn").alias("suggested_inn"))
        .agg(
            expr("max(digit_evidence) AS digit_evidence"),
            expr("max(score) AS name_score"),
        )
        .selectExpr(
            "*",
            f"CASE digit_evidence {weights} ELSE 0 END + nvl(name_score, 0) AS evidence",
        )
        .filter(col("evidence") >= MIN_EVIDENCE)
        .groupBy("company_id")
        .agg(
            expr(
                "max(struct(evidence, suggested_inn, digit_evidence, name_score)) AS best"
            )
        )
        .select(
            "company_id", "best.suggested_inn", "best.digit_evidence", "best.name_score"
        )
    )
