"""Query entry points that run each model against a source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formtally.catalog import OZ, RA
from formtally.defaults import TODAY
from formtally.functions.amounts import cast_decimals_to_double
from formtally.models import anomalies, costs, names, outlook, repairs, segments
from formtally.sources.tables import Source, Tables


def claims_forecast(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Forecast each company's current-quarter claims, which reports can only show as zero."""
    tables = Tables(spark, source)
    return cast_decimals_to_double(
        outlook.forecast_claims(tables.companies, tables.forms(RA), today)
    )


def suspension_risk(
    spark: SparkSession, source: Source, year: int = TODAY.year
) -> DataFrame:
    """Score each company's risk of reporting a suspension in a year, to prioritize inspections."""
    tables = Tables(spark, source)
    return outlook.score_suspension_risk(tables.companies, tables.forms(RA), year)


def missing_cost_estimates(
    spark: SparkSession, source: Source, held_out_year: int = TODAY.year
) -> DataFrame:
    """Impute missing quality costs, which reports would otherwise fill with zero."""
    tables = Tables(spark, source)
    estimates = costs.estimate_quality_costs(
        tables.companies, tables.forms(RA, OZ), held_out_year
    )
    return cast_decimals_to_double(estimates)


def repair_cost_model(spark: SparkSession, source: Source) -> DataFrame:
    """Regress repair costs on accepted claims and unit cost for each year."""
    tables = Tables(spark, source)
    return costs.fit_repair_costs(tables.companies, tables.forms(RA, OZ))


def defect_profile_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster companies by their distribution of defect causes, for peer comparison."""
    tables = Tables(spark, source)
    return cast_decimals_to_double(
        segments.segment_by_causes(tables.companies, tables.form(RA))
    )


def registry_name_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match companies to registry entries by name, as a fallback for missing or incorrect INNs."""
    tables = Tables(spark, source)
    return names.match_entries_by_name(tables.companies, tables.registry)


def inn_repair_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the most likely INN, with evidence, for each company that has no registry match."""
    tables = Tables(spark, source)
    return repairs.suggest_inns(tables.companies, tables.registry)


def form_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an anomaly score for every row of the defects and claims form."""
    tables = Tables(spark, source)
    return anomalies.score_rows(tables.rereadable(tables.form(RA)), RA)
