"""Analytics based on compact, mergeable sketches that are built map-side."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from formtally.analytics.overview import get_rollup_level
from formtally.catalog import CATALOG_A, Catalog, Form
from formtally.functions.periods import report_quarter_index, year_and_quarter, year_of
from formtally.operators.facts import explode_metrics, unpivot
from formtally.operators.forms import (
    Forms,
    select_form_metadata,
    filter_labelled,
    map_and_union_forms,
)
from formtally.operators.skew import join_lookup, repartition_if_small
from formtally.storage.workspace import materialize

# 2 ** 14 registers give a standard error of 0.8% in 8 to 16 KB.
HLL_PRECISION = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Peers are split into 2 ** 7 equal-frequency bands.
BAND_BITS = 7


def build_reporter_sketches(forms: Forms, catalog: Catalog = CATALOG_A) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of ids with non-zero values per metric, year and quarter."""

    def build_form_sketches(form: Form, df: DataFrame) -> DataFrame:
        metrics = catalog.of(form)
        sketch_template = (
            f"hll_sketch_agg(IF({{row}} != 0, company_id, NULL), {HLL_PRECISION})"
        )
        return (
            repartition_if_small(df.filter("company_id IS NOT NULL"), "period")
            .groupBy(report_quarter_index(form).alias("quarter_index"))
            .agg(expr(f"{metrics.array_sql(sketch_template)} AS sketches"))
        )

    return (
        explode_metrics(
            map_and_union_forms(filter_labelled(forms), build_form_sketches), catalog
        )
        .select("metric", *year_and_quarter(), expr("sketches[metric_no] AS sketch"))
        .filter("hll_sketch_estimate(sketch) > 0")
    )


def estimate_reporter_counts(sketches: DataFrame) -> DataFrame:
    """Merge quarterly sketches to estimate distinct reporters by quarter, by year and overall."""
    keys = ["metric", "year", "quarter"]
    return (
        sketches.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS reporters"))
        .select(get_rollup_level(), *keys, "reporters")
    )


def compute_entry_quantiles(forms: Forms, catalog: Catalog = CATALOG_A) -> DataFrame:
    """Compute approximate quantiles of row-level values per metric and year."""
    probabilities_sql = f"array{tuple(QUANTILES.values())}"

    def compute_form_quantiles(form: Form, df: DataFrame) -> DataFrame:
        metrics = catalog.of(form)
        quantiles_template = f"percentile_approx(double({{row}}), {probabilities_sql}, {QUANTILE_ACCURACY})"
        return (
            repartition_if_small(
                df.filter("period IS NOT NULL"), "company_id", "period"
            )
            .groupBy(year_of().alias("year"))
            .agg(
                expr(f"{metrics.array_sql('count({row})')} AS counts"),
                expr(f"{metrics.array_sql(quantiles_template)} AS quantiles"),
            )
        )

    return (
        explode_metrics(map_and_union_forms(forms, compute_form_quantiles), catalog)
        .filter("counts[metric_no] > 0")
        .selectExpr(
            "metric",
            "year",
            "counts[metric_no] AS value_count",
            *(
                f"quantiles[metric_no][{i}] AS {name}"
                for i, name in enumerate(QUANTILES)
            ),
        )
    )


def estimate_peer_percentiles(
    year_totals: DataFrame, catalog: Catalog = CATALOG_A
) -> DataFrame:
    """Estimate each yearly total's percentile rank among all companies, to within 0.01.

    Avoids a full ranking by assigning each total to a band with a binary search over the peer
    quantiles. The quantiles are materialized first so that retried tasks see the same values.
    """
    num_bands = 2**BAND_BITS
    probabilities_sql = (
        f"array{tuple(band / num_bands for band in range(1, num_bands))}"
    )
    totals = unpivot(materialize(year_totals), catalog).filter("value IS NOT NULL")
    totals = totals.selectExpr("company_id", "year", "metric", "double(value) AS value")
    peer_quantiles = materialize(
        totals.groupBy("year", "metric").agg(
            expr("count(*) AS peer_count"),
            expr(
                f"percentile_approx(value, {probabilities_sql}, {QUANTILE_ACCURACY}) AS limits"
            ),
        )
    )
    with_bands = join_lookup(
        totals, peer_quantiles, ["year", "metric"], spread_by="company_id"
    )
    with_bands = with_bands.withColumn("band", lit(0))
    for step in (2**bit for bit in reversed(range(BAND_BITS))):
        next_band_sql = f"IF(value >= limits[band + {step - 1}], band + {step}, band)"
        with_bands = with_bands.withColumn("band", expr(next_band_sql))
    midpoint_sql = f"(band + 0.5D) / {num_bands}"
    return with_bands.selectExpr(
        *totals.columns, "peer_count", f"{midpoint_sql} AS percentile"
    )


def find_heavy_hitters(forms: Forms, inverse_support: int = 500) -> DataFrame:
    """Return company ids with over ``1 / inverse_support`` of a form's rows, and their row counts.

    The first pass counts rows per hash bucket rather than per id. A heavy hitter's bucket must
    also exceed the threshold, and each form has fewer than ``inverse_support`` such buckets, so
    they are broadcast and the second pass counts only their ids (Fang et al., "Computing iceberg
    queries efficiently", 1998).
    """
    bucketed = (
        select_form_metadata(forms)
        .filter("company_id IS NOT NULL")
        .selectExpr(
            "form",
            "company_id",
            f"pmod(xxhash64(company_id), {16 * inverse_support}) AS bucket",
        )
    )
    exceeds_threshold = f"count * {inverse_support} > form_rows"
    candidate_buckets = (
        bucketed.groupBy("form", "bucket")
        .count()
        .selectExpr("*", "sum(count) OVER (PARTITION BY form) AS form_rows")
        .filter(exceeds_threshold)
        .drop("count")
    )
    return (
        bucketed.join(broadcast(candidate_buckets), ["form", "bucket"])
        .groupBy("form", "company_id", "form_rows")
        .count()
        .filter(exceeds_threshold)
        .selectExpr("form", "company_id", "count AS estimated_rows", "form_rows")
    )
