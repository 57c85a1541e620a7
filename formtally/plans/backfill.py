"""Resumable backfill of the full report history, checkpointed by year."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from formtally.functions.amounts import sum_or_zero, format_two_decimals
from formtally.operators.facts import filings, unpivot, with_company
from formtally.plans.reports import SparseReport
from formtally.session import run_concurrently
from formtally.sources.report_files import read_report_csv, write_report_csv
from formtally.storage.files import Location
from formtally.storage.workspace import create_work_folder

# Each completed year has an empty marker file in this directory. All state is encoded in the file
# name, so a checkpoint cannot be partially written.
_CHECKPOINT_DIR = "_finished"
_CHECKPOINT_PATTERN = re.compile(r"year=(-?\d+),run=(\d+)")

_TOTALS_SCHEMA = (
    "year bigint, written_by bigint, row_count bigint, inn_count bigint, null_values bigint, "
    "value_total decimal(38,2)"
)


def finished_years(spark: SparkSession, output_dir: str) -> dict[int, int]:
    """Return a mapping from each fully published year to the number of the run that wrote it."""
    matches = map(
        _CHECKPOINT_PATTERN.fullmatch,
        Location(spark, f"{output_dir}/{_CHECKPOINT_DIR}").names(),
    )
    return {int(match[1]): int(match[2]) for match in matches if match}


def backfill(
    report: SparseReport,
    output_dir: str,
    through_year: int | None = None,
    compression: str = "none",
) -> list[int]:
    """Publish each pending year as CSV in ``<output_dir>/<year>`` and return the years written.

    A year is checkpointed only after its directory is published. A restart skips checkpointed
    years and overwrites the others. ``through_year`` is the last year to process, inclusive.
    ``compression`` applies to each part file and may differ between runs.
    """
    spark = report.companies.sparkSession
    checkpoints = finished_years(spark, output_dir)
    run_id = max(checkpoints.values(), default=0) + 1
    pending_df = pending_filings(report, checkpoints, through_year)

    # Stage the packed filings in one source scan so that each year reads only its own partition.
    staging_path = f"{create_work_folder(spark, 'backfill')}/filings"
    pending_df.write.partitionBy("year").parquet(staging_path)
    staged_df = spark.read.schema(pending_df.schema).parquet(staging_path)
    partitions = (name.partition("=") for name in Location(spark, staging_path).names())
    years = sorted(int(value) for column, _, value in partitions if column == "year")

    def publish_year(year: int) -> None:
        year_df = unpivot(staged_df.filter(f"year = {year}"), report.catalog)
        write_report_csv(
            year_df,
            f"{output_dir}/{year}",
            format_two_decimals(),
            compression=compression,
        )
        Location(
            spark, f"{output_dir}/{_CHECKPOINT_DIR}/year={year},run={run_id}"
        ).write_text("")

    run_concurrently(spark, publish_year, years)
    return years


def pending_filings(
    report: SparseReport,
    completed_years: Collection[int],
    through_year: int | None = None,
) -> DataFrame:
    """Return filings for pending years, filtering by date range to allow predicate pushdown."""
    is_pending = isnotnull("period")
    range_starts = sorted(
        year for year in completed_years if year - 1 not in completed_years
    )
    range_ends = sorted(
        year for year in completed_years if year + 1 not in completed_years
    )
    for start_year, end_year in zip(range_starts, range_ends):
        is_pending &= _is_before_year(start_year) | ~_is_before_year(end_year + 1)
    if through_year is not None:
        is_pending &= _is_before_year(through_year + 1)
    forms = {form: df.filter(is_pending) for form, df in report.forms.items()}
    return with_company(filings(forms, report.catalog), report.members)


def backfill_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compute control totals for each completed year from its published files."""
    checkpoints = finished_years(spark, output_dir)
    if not checkpoints:
        return spark.createDataFrame([], _TOTALS_SCHEMA)
    year_run_pairs = ", ".join(
        f"{year}L, {run_id}L" for year, run_id in checkpoints.items()
    )
    return (
        read_report_csv(spark, *(f"{output_dir}/{year}" for year in checkpoints))
        .groupBy("year")
        .agg(
            expr(f"map({year_run_pairs})[year] AS written_by"),
            expr("count(*) AS row_count"),
            expr("count(DISTINCT inn) AS inn_count"),
            expr("count_if(value IS NULL) AS null_values"),
            sum_or_zero(col("value").cast("decimal(38,2)")).alias("value_total"),
        )
    )


def _is_before_year(year: int) -> Column:
    return expr(f"period < make_date({year}, 1, 1)")
