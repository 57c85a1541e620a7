"""Predefined audit queries that run against a source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formtally.audits import arrivals, comparisons, coverage, entries, losses, published
from formtally.catalog import CATALOG_A, OZ, RA, Catalog
from formtally.defaults import PUBLISHED_RANGE, REPORTING_RANGE, TODAY
from formtally.errors import fail_on_rows
from formtally.functions.amounts import cast_decimals_to_double
from formtally.functions.periods import DateRange
from formtally.operators.registry import registered_companies
from formtally.sources.tables import Source, Tables
from formtally.storage.workspace import materialize, resolve_output_path


def form_row_funnel(
    spark: SparkSession, source: Source, period: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Count form rows by outcome: reported, or the first exclusion reason."""
    tables = Tables(spark, source)
    return losses.build_row_funnel(
        tables.companies, tables.forms(), tables.registry, period
    )


def strict_run_blockers(spark: SparkSession, source: Source) -> DataFrame:
    """List all violations that would fail a strict keyed export, so they can be fixed together."""
    tables = Tables(spark, source)
    return losses.find_strict_export_blockers(
        tables.companies, tables.forms(), tables.registry
    )


def orphan_forms(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Quarantine form rows with no matching company and summarize them per company id."""
    tables = Tables(spark, source)
    output_dir = resolve_output_path(spark, output, "orphans")
    orphans = losses.quarantine_orphans(tables.companies, tables.forms(), output_dir)
    return losses.summarize_orphans(orphans)


def off_quarter_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the quarterly metric amounts excluded for being dated outside a quarter's last month."""
    tables = Tables(spark, source)
    return cast_decimals_to_double(
        losses.compute_off_quarter_amounts(tables.companies, tables.forms(RA, OZ))
    )


def cell_last_wins(spark: SparkSession, source: Source) -> DataFrame:
    """List keyed report cells with multiple facts, with the retained value and discarded total."""
    tables = Tables(spark, source)
    return cast_decimals_to_double(
        losses.find_cell_conflicts(tables.companies, tables.forms())
    )


def field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile missing, negative and extreme values for each numbered field and year."""
    return cast_decimals_to_double(
        entries.profile_fields(Tables(spark, source).forms())
    )


def form_rule_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Report forms that violate consistency rules, so that companies can correct them."""
    return entries.count_rule_violations(Tables(spark, source).forms())


def repeated_submissions(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate or resubmitted forms and measure how much they inflate the totals."""
    return cast_decimals_to_double(
        entries.find_duplicate_submissions(Tables(spark, source).forms())
    )


def zero_provenance(
    spark: SparkSession, source: Source, period: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Distinguish reported zeros from null fields and missing filings in a zero-filled report."""
    tables = Tables(spark, source)
    registered = registered_companies(tables.companies, tables.company_file)
    return coverage.compute_metric_coverage(registered, tables.forms(), period)


def reporting_gaps(
    spark: SparkSession, source: Source, period: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Find consecutive quarters that a company missed after first filing a quarterly form."""
    tables = Tables(spark, source)
    return coverage.find_filing_gaps(
        tables.companies, tables.forms(RA, OZ), period.quarters
    )


def submission_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the lag between quarter end and form arrival, to help schedule the export."""
    return arrivals.compute_arrival_lag_percentiles(Tables(spark, source).forms())


def report_restatements(
    spark: SparkSession,
    source: Source,
    end: date = date(2025, 1, 1),
    run_day: date = date(2025, 3, 1),
) -> DataFrame:
    """Find values published by an earlier run that late-arriving forms have since changed."""
    tables = Tables(spark, source)
    registered = registered_companies(tables.companies, tables.company_file)
    return cast_decimals_to_double(
        arrivals.find_restatements(registered, tables.forms(), end, run_day)
    )


def fact_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the version history of each company's claims count, for auditing past exports."""
    tables = Tables(spark, source)
    versions = arrivals.build_value_history(
        tables.companies, tables.form(RA), "field13"
    )
    return cast_decimals_to_double(versions.withColumnRenamed("figure", "claims"))


def profile_reconciliation(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Find discrepancies between the three report profiles over the years they all cover."""
    tables = Tables(spark, source)
    inputs = (tables.companies, tables.forms(), tables.registry)
    return cast_decimals_to_double(comparisons.reconcile_profiles(*inputs, today))


def catalog_differences(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each company's yearly metric values under catalogs A and B."""
    tables = Tables(spark, source)
    return cast_decimals_to_double(
        comparisons.compare_catalogs(tables.companies, tables.forms())
    )


def export_changes(
    spark: SparkSession,
    source: Source,
    old: str | None = None,
    new: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish the cells that differ between two exports, for incremental loading."""
    old_export = _load_export(spark, source, "published_old", old)
    new_export = _load_export(spark, source, "published_new", new)
    changes = published.ChangeSet.publish(
        old_export, new_export, resolve_output_path(spark, output, "changes")
    )
    return cast_decimals_to_double(changes.cells)


def export_completeness(
    spark: SparkSession,
    source: Source,
    new: str | None = None,
    period: DateRange = PUBLISHED_RANGE,
    catalog: Catalog = CATALOG_A,
    strict: bool = False,
) -> DataFrame:
    """Count missing, unexpected and null records per company before loading a zero-filled export."""
    export = _load_export(spark, source, "published_new", new)
    completeness = published.compute_completeness(export, period.quarters, catalog)
    if strict:
        completeness = materialize(completeness)
        fail_on_rows({"the export": completeness.filter("NOT complete")})
    return completeness


def _load_export(
    spark: SparkSession, source: Source, table: str, path: str | None
) -> DataFrame:
    return (
        published.read_published_export(spark, path)
        if path
        else Tables(spark, source).typed(table)
    )
