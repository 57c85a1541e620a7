"""Predefined queries that build the reports and stored tables from a source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formtally.catalog import CATALOG_A, Catalog
from formtally.defaults import ONE_QUARTER, TODAY
from formtally.functions.amounts import cast_decimals_to_double, format_trimmed_decimal
from formtally.operators.registry import registered_companies
from formtally.plans.backfill import backfill, backfill_totals
from formtally.plans.extract import control_totals, extract_tables
from formtally.plans.reports import DenseReport, KeyedReport, SparseReport
from formtally.plans.tables import long_facts, wide_report
from formtally.sources.report_files import (
    read_quoted_records,
    read_report_csv,
    with_headings,
    write_report_csv,
)
from formtally.sources.tables import Source, Tables
from formtally.storage.publish import publish_table
from formtally.storage.workspace import resolve_output_path

SPARSE_VIEW = "quality_report"


def report_dense(
    spark: SparkSession,
    source: Source,
    start: date | None = ONE_QUARTER.start,
    end: date | None = ONE_QUARTER.end,
    today: date = TODAY,
    strict: bool = False,
) -> DataFrame:
    """Return the zero-filled catalog A report for a date range as typed rows."""
    tables = Tables(spark, source)
    report = DenseReport(
        tables.companies, tables.forms(), tables.registry, start, end, today
    )
    if strict:
        report.check()
    return cast_decimals_to_double(report.rows())


def report_keyed(
    spark: SparkSession,
    source: Source,
    start: date | None = ONE_QUARTER.start,
    end: date | None = None,
    today: date = TODAY,
    strict: bool = False,
) -> DataFrame:
    """Return the zero-filled catalog B report with one typed value per hash, quarter and metric."""
    tables = Tables(spark, source)
    report = KeyedReport(
        tables.companies, tables.forms(), tables.registry, start, end, today
    )
    if strict:
        report.check()
    return cast_decimals_to_double(report.rows())


def report_sparse(
    spark: SparkSession, source: Source, view: str = SPARSE_VIEW
) -> DataFrame:
    """Return the full, ranked history of the loaded registry's companies and create a temp view."""
    report = _observed_history(spark, source)
    report.create_view(view)
    return cast_decimals_to_double(report.numbered_rows())


def report_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Return the spreadsheet report: one row per hash and quarter, one column per metric."""
    tables = Tables(spark, source)
    registered_df = registered_companies(tables.companies, tables.company_file)
    return cast_decimals_to_double(wide_report(registered_df, tables.forms()))


def project_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sparse report in its published schema: seven columns with Russian headers."""
    return cast_decimals_to_double(
        with_headings(_observed_history(spark, source).rows())
    )


def densify_by_name(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return the dense report before zero-filling, with nulls for missing or empty values."""
    tables = Tables(spark, source)
    report = DenseReport(tables.companies, tables.forms(), tables.registry, today=today)
    return cast_decimals_to_double(report.cells())


def densify_by_hash(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return the keyed report before zero-filling, with nulls for missing or empty values."""
    tables = Tables(spark, source)
    report = KeyedReport(tables.companies, tables.forms(), tables.registry, today=today)
    return cast_decimals_to_double(report.cells())


def sort_grid_order(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return the dense report in export order: by quarter, then by catalog position."""
    tables = Tables(spark, source)
    report = DenseReport(tables.companies, tables.forms(), tables.registry, today=today)
    return cast_decimals_to_double(report.rows(ordered=True))


def sort_by_company(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sparse report in export order: by company id, year, quarter and metric name."""
    return cast_decimals_to_double(_observed_history(spark, source).rows(ordered=True))


def export_csv(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Publish the sparse report as standard CSV with a header and return the written rows."""
    path = resolve_output_path(spark, output, "report")
    report_df = _observed_history(spark, source).rows()
    write_report_csv(report_df, path, format_trimmed_decimal(), compression=compression)
    return read_report_csv(spark, path)


def export_csv_quoted(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Publish the sparse report as fully quoted records and return them as written."""
    path = resolve_output_path(spark, output, "report")
    _observed_history(spark, source).write(path, compression=compression)
    return read_quoted_records(spark, path)


def report_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pause_after: int = 2021,
    compression: str = "gzip",
) -> DataFrame:
    """Backfill one CSV directory per year in two runs and return each year's control totals."""
    output_dir = resolve_output_path(spark, output, "history")
    report = _observed_history(spark, source)
    backfill(report, output_dir, through_year=pause_after, compression=compression)
    backfill(report, output_dir, compression=compression)
    return cast_decimals_to_double(backfill_totals(spark, output_dir))


def scan_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract the company and form tables to storage and return the extract's control totals."""
    extracted_tables = extract_tables(
        spark, source, resolve_output_path(spark, output, "extract")
    )
    return cast_decimals_to_double(
        control_totals(extracted_tables.companies, extracted_tables.forms())
    )


def metric_facts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    catalog: Catalog = CATALOG_A,
) -> DataFrame:
    """Publish and return a long-format fact table of named metrics for all companies."""
    tables = Tables(spark, source)
    facts_df = long_facts(tables.companies, tables.forms(*catalog.forms), catalog)
    return cast_decimals_to_double(
        publish_table(facts_df, resolve_output_path(spark, output, "facts"))
    )


def _observed_history(spark: SparkSession, source: Source) -> SparseReport:
    tables = Tables(spark, source)
    return SparseReport(tables.companies, tables.forms(), tables.company_file)
