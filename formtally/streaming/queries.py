"""Entry points that run the streaming jobs over a folder of input tables.

Each job processes all available files and returns its stored result. Rerunning with the same
``output`` processes only new files. With a trigger ``interval``, the job keeps monitoring the
folder until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from formtally.catalog import OZ, RA
from formtally.functions.amounts import cast_decimals_to_double
from formtally.operators.registry import registered_companies
from formtally.sources.tables import Tables
from formtally.storage.workspace import resolve_output_path
from formtally.streaming.intake import DeduplicatedTable, FormIngestion
from formtally.streaming.live_tables import (
    FormPairing,
    LatestRegistry,
    LiveReport,
    WeeklyIngestionStats,
)
from formtally.streaming.runtime import await_queries, read_form_streams, read_stream


def stream_form_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest valid form rows, quarantine the rest, and return totals by status and year."""
    ingestion = FormIngestion(spark, resolve_output_path(spark, output, "intake"))
    companies_df = Tables(spark, folder).companies
    await_queries(
        *ingestion.start(companies_df, read_form_streams(spark, folder), interval)
    )
    return cast_decimals_to_double(ingestion.totals())


def stream_dedup_submissions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Store deduplicated defects and claims (RA) rows, then aggregate by company and period."""
    deduplicated_table = DeduplicatedTable(
        spark, resolve_output_path(spark, output, "distinct"), RA
    )
    await_queries(
        deduplicated_table.start(read_stream(spark, folder, RA.name), interval)
    )
    totals_df = (
        deduplicated_table.read()
        .groupBy("company_id", "period")
        .agg(
            expr("count(*) AS row_count"),
            expr("sum(field13) AS claims"),
            expr("sum(field3) AS product_cost"),
        )
    )
    return cast_decimals_to_double(totals_df)


def stream_report_cells(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update report metrics for registered companies as their forms arrive."""
    report = LiveReport(spark, resolve_output_path(spark, output, "cells"))
    tables = Tables(spark, folder)
    registered_df = registered_companies(tables.companies, tables.company_file)
    await_queries(
        *report.start(registered_df, read_form_streams(spark, folder), interval)
    )
    return cast_decimals_to_double(report.read())


def stream_intake_windows(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count form submissions per week, including how many are for stale reporting periods."""
    weekly_stats = WeeklyIngestionStats(
        spark, resolve_output_path(spark, output, "weeks")
    )
    await_queries(weekly_stats.start(read_form_streams(spark, folder), interval))
    return weekly_stats.read()


def stream_form_pairing(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track whether each company has filed both quarterly forms, and the time between them."""
    pairing = FormPairing(spark, resolve_output_path(spark, output, "pairs"))
    await_queries(pairing.start(read_form_streams(spark, folder, RA, OZ), interval))
    return pairing.read()


def stream_registry_latest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest hash for each INN from a stream of registry entries."""
    registry = LatestRegistry(spark, resolve_output_path(spark, output, "registry"))
    await_queries(*registry.start(read_stream(spark, folder, "registry"), interval))
    return registry.read()
