"""Yearly company rankings that avoid sorting a whole year in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, expr, lit, row_number

from formtally.catalog import CATALOG_A, Catalog
from formtally.functions.amounts import safe_divide
from formtally.functions.rules import first_matching_rule
from formtally.operators.facts import by_year, unpivot, wide_totals, year_totals
from formtally.operators.forms import Forms
from formtally.operators.running import running_totals

# A company qualifies for a tier if higher-ranked companies have less than this percent of claims.
TIER_LIMITS = {"A": 80, "B": 95}


def rank_top_contributors(
    registered: DataFrame, forms: Forms, top_n: int = 10, catalog: Catalog = CATALOG_A
) -> DataFrame:
    """Return the ``top_n`` companies per metric and year, with their share of the grand total.

    Spark applies the row number limit within each task before the shuffle, so each task emits
    only its local top N.
    """
    rank_window = Window.partitionBy("year", "metric").orderBy(
        desc("value"), "company_id"
    )
    totals = unpivot(year_totals(registered, forms, catalog), catalog).filter(
        "value > 0"
    )
    grand_totals = totals.groupBy("year", "metric").agg(expr("sum(value) AS whole"))
    return (
        totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(grand_totals, ["year", "metric"])
        .join(registered, "company_id")
        .select(
            "year",
            "metric",
            expr("bigint(place) AS place"),
            "company_id",
            "hash",
            "name",
            "value",
            safe_divide("value", "whole").alias("share"),
        )
    )


def assign_claim_tiers(companies: DataFrame, forms: Forms) -> DataFrame:
    """Return each company's rank by yearly claims, cumulative share and ABC tier."""
    claims = wide_totals(
        companies, forms, CATALOG_A.pick_as(claims="Claims_count"), by_year
    )
    ranked = running_totals(
        claims.filter("claims > 0"),
        ["year"],
        [desc("claims"), "company_id"],
        totals={"place": lit(1), "cumulative": "claims"},
    )
    # Small enough to broadcast: one row per calendar year.
    grand_totals = broadcast(ranked.groupBy("year").agg(expr("sum(claims) AS whole")))
    tier_conditions = {
        tier: expr(f"100 * (cumulative - claims) < {percent} * whole")
        for tier, percent in TIER_LIMITS.items()
    }
    return ranked.join(grand_totals, "year").select(
        "company_id",
        "year",
        "claims",
        "place",
        safe_divide("cumulative", "whole").alias("cumulative_share"),
        first_matching_rule(**tier_conditions, otherwise="C").alias("tier"),
    )
