"""Predefined analytics queries over a data source."""

from pyspark.sql import DataFrame, SparkSession

from formtally.analytics import overview, rankings, scorecards, series, sketches
from formtally.catalog import CATALOG_A, OZ, RA
from formtally.defaults import REPORTING_RANGE
from formtally.functions.amounts import cast_decimals_to_double
from formtally.functions.periods import DateRange
from formtally.operators.facts import quarter_totals, year_totals
from formtally.operators.registry import registered_companies
from formtally.sources.tables import Source, Tables
from formtally.storage.publish import publish_table
from formtally.storage.workspace import resolve_output_path


def metric_totals_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each metric across registered companies by quarter, by year and overall."""
    tables = Tables(spark, source)
    registered = registered_companies(tables.companies, tables.company_file)
    return cast_decimals_to_double(
        overview.rollup_metric_totals(registered, tables.forms())
    )


def metric_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate metrics across companies and years to identify redundant metrics."""
    tables = Tables(spark, source)
    return overview.compute_metric_correlations(tables.companies, tables.forms())


def quality_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each company's quarterly yield, claim acceptance, defect rate and reliability."""
    tables = Tables(spark, source)
    return scorecards.compute_quarterly_ratios(tables.companies, tables.forms(RA))


def cost_of_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each company's yearly cost of quality from all three forms."""
    tables = Tables(spark, source)
    return cast_decimals_to_double(
        scorecards.compute_yearly_costs(tables.companies, tables.forms())
    )


def defect_cause_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company's top defect cause per year, along with the previous year's."""
    tables = Tables(spark, source)
    return cast_decimals_to_double(
        scorecards.find_top_defect_causes(tables.companies, tables.forms(RA))
    )


def metric_period_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year changes in each company's metrics."""
    tables = Tables(spark, source)
    totals = quarter_totals(tables.companies, tables.forms(), CATALOG_A)
    return cast_decimals_to_double(series.compute_period_changes(totals))


def metric_running_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute year-to-date and trailing four-quarter sums of each company's metrics."""
    tables = Tables(spark, source)
    totals = quarter_totals(tables.companies, tables.forms(RA, OZ), CATALOG_A)
    return cast_decimals_to_double(series.compute_running_totals(totals))


def metric_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Detect outliers in each company's quarterly history, such as amounts in the wrong unit."""
    tables = Tables(spark, source)
    totals = quarter_totals(tables.companies, tables.forms(RA, OZ), CATALOG_A)
    return cast_decimals_to_double(series.detect_outliers(totals))


def defect_rate_trends(
    spark: SparkSession, source: Source, period: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Fit a linear trend to each company's defect rate to identify declining quality."""
    tables = Tables(spark, source)
    return series.fit_defect_trends(tables.companies, tables.forms(RA), period.quarters)


def top_companies(spark: SparkSession, source: Source, places: int = 10) -> DataFrame:
    """Return the registered companies with the highest totals per metric and year."""
    tables = Tables(spark, source)
    registered = registered_companies(tables.companies, tables.company_file)
    return cast_decimals_to_double(
        rankings.rank_top_contributors(registered, tables.forms(), places)
    )


def claims_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all companies by yearly claims and assign ABC tiers by cumulative share."""
    tables = Tables(spark, source)
    return cast_decimals_to_double(
        rankings.assign_claim_tiers(tables.companies, tables.forms(RA))
    )


def approx_reporting_companies(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish quarterly sketches and estimate distinct reporters per metric and rollup level."""
    quarterly_sketches = sketches.build_reporter_sketches(Tables(spark, source).forms())
    return sketches.estimate_reporter_counts(
        publish_table(
            quarterly_sketches, resolve_output_path(spark, output, "sketches")
        )
    )


def approx_metric_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of row-level values per metric and year, for validation thresholds."""
    return sketches.compute_entry_quantiles(Tables(spark, source).forms())


def approx_peer_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each company's percentile rank among all companies per metric and year."""
    tables = Tables(spark, source)
    return sketches.estimate_peer_percentiles(
        year_totals(tables.companies, tables.forms(), CATALOG_A)
    )


def approx_heavy_filers(spark: SparkSession, source: Source) -> DataFrame:
    """Find companies that submit a large share of a form's rows and so dominate its totals."""
    return sketches.find_heavy_hitters(Tables(spark, source).forms())
