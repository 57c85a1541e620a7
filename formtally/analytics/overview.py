"""Metric rollups and correlations across all companies."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from formtally.catalog import CATALOG_A, Catalog, Form
from formtally.functions.amounts import snap_to_zero
from formtally.functions.periods import year_and_quarter
from formtally.functions.rules import first_matching_rule
from formtally.operators.facts import by_quarter, by_year, explode_metrics, wide_totals
from formtally.operators.forms import Forms, map_and_union_forms
from formtally.operators.skew import repartition_if_large

MIN_CORRELATED_PAIRS = 3


def get_rollup_level() -> Column:
    """Return the rollup ``level`` column. Assumes year and quarter are non-null before rollup."""
    level = first_matching_rule(
        all=isnull("year"), year=isnull("quarter"), otherwise="quarter"
    )
    return level.alias("level")


def rollup_metric_totals(
    companies: DataFrame, forms: Forms, catalog: Catalog = CATALOG_A
) -> DataFrame:
    """Compute each metric's total and exact company count by quarter, by year and overall.

    Pre-aggregating leaves one row per company and rollup group, which avoids distinct counts.
    The levels are exploded explicitly because grouping sets would add another shuffle.
    """
    levels_sql = (
        "inline(array(struct(year, quarter), struct(year, NULL AS quarter), "
        "struct(NULL AS year, NULL AS quarter)))"
    )

    def rollup_form(form: Form, df: DataFrame) -> DataFrame:
        metrics = catalog.of(form)
        totals = wide_totals(companies, {form: df}, metrics, by_quarter)
        return (
            repartition_if_large(totals, [df], "company_id")
            .select("*", *year_and_quarter())
            .selectExpr("company_id", *metrics.names, levels_sql)
            .groupBy("company_id", "year", "quarter")
            .agg(*(expr(f"sum({name}) AS {name}") for name in metrics.names))
            .groupBy("year", "quarter")
            .agg(
                expr(f"{metrics.array_sql('sum({name})')} AS totals"),
                expr(f"{metrics.array_sql('count({name})')} AS counts"),
            )
        )

    return (
        explode_metrics(map_and_union_forms(forms, rollup_form), catalog)
        .filter("counts[metric_no] > 0")
        .select(
            get_rollup_level(),
            "metric",
            "year",
            "quarter",
            expr("totals[metric_no] AS total"),
            expr("counts[metric_no] AS company_count"),
        )
    )


def compute_metric_correlations(
    companies: DataFrame, forms: Forms, catalog: Catalog = CATALOG_A
) -> DataFrame:
    """Compute Pearson correlations of log-transformed yearly totals over pairwise-complete rows.

    Metric pairs are a fixed list of catalog index pairs. Their moments are partially aggregated
    in the task that generates them, so each task shuffles one row per pair.
    """
    pairs = list(combinations(range(len(catalog)), 2))
    pairs_sql = (
        f"inline(array({', '.join(f'struct({a} AS a, {b} AS b)' for a, b in pairs)}))"
    )
    log_totals_sql = catalog.array_sql("IF({name} >= 0, log1p({name}), NULL)")
    pair_stats = (
        wide_totals(companies, forms, catalog, by_year)
        .selectExpr(f"{log_totals_sql} AS logs")
        .selectExpr("logs", pairs_sql)
        .selectExpr("a", "b", "logs[a] AS x", "logs[b] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            expr("count(*) AS pair_count"),
            expr("min(x) < max(x) AND min(y) < max(y) AS both_vary"),
            expr(
                "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS pearson"
            ),
        )
    )
    names_sql = catalog.array_sql("'{name}'")
    is_defined = col("both_vary") & (col("pair_count") >= MIN_CORRELATED_PAIRS)
    return (
        companies.sparkSession.sql(f"SELECT {pairs_sql}")
        .join(pair_stats, ["a", "b"], "left")
        .select(
            expr(f"{names_sql}[a] AS metric_a"),
            expr(f"{names_sql}[b] AS metric_b"),
            expr("coalesce(pair_count, 0) AS pair_count"),
            when(is_defined, snap_to_zero(col("pearson"))).alias("correlation"),
        )
    )
