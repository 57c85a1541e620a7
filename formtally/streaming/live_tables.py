"""Incrementally updated tables: report metrics, ingestion stats, form pairing and the registry."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, window
from pyspark.sql.streaming import StreamingQuery

from formtally.catalog import OZ, RA
from formtally.functions.amounts import coalesce_zero
from formtally.functions.periods import calendar_quarter_index, year_and_quarter
from formtally.functions.rules import first_matching_rule
from formtally.operators.forms import Forms, select_form_metadata, filter_labelled
from formtally.operators.registry import last_entry_per_inn, malformed_inns
from formtally.plans.totals_table import QuarterTotalsTable
from formtally.sources.schemas import get_schema_ddl
from formtally.storage.append_table import AppendTable
from formtally.storage.keyed_table import QUARTER_PARTITION_EXPR, KeyedTable
from formtally.streaming.runtime import start_foreach_batch, start_upsert_stream

STALE_AFTER_DAYS = 180
PAIRING_INTERVAL = "30 DAYS"


class LiveReport:
    """Report metrics per INN and quarter, updated incrementally with each micro-batch.

    The registered companies must not change between runs that use the same output folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._totals = QuarterTotalsTable(spark, folder, owner=["inn", "hash"])

    def start(
        self, registered_df: DataFrame, streams: Forms, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start one query per form. Batches are aggregated per company before the company join."""
        return [
            start_foreach_batch(
                stream_df,
                partial(self._totals.merge_form, registered_df, form),
                f"{self._totals.path}/checkpoint/{form.name}",
                interval,
            )
            for form, stream_df in streams.items()
        ]

    def read(self) -> DataFrame:
        value = coalesce_zero("value").alias("value")
        return self._totals.cells().select(
            "inn", "year", "quarter", "metric", "hash", value
        )


class WeeklyIngestionStats:
    """Row counts per form and submission week, including counts of rows for stale periods."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, ["form", "week_start"])

    def start(self, streams: Forms, interval: str | None = None) -> StreamingQuery:
        # Windows are aligned to 1970-01-01, so offset them by four days to start on Monday.
        week_window = window("submitted_at", "7 days", startTime="4 days")
        is_stale = f"datediff(date(submitted_at), period) > {STALE_AFTER_DAYS}"
        weekly_stats_df = (
            select_form_metadata(streams)
            .groupBy("form", week_window)
            .agg(
                expr("count(*) AS row_count"),
                expr(f"count_if({is_stale}) AS stale_rows"),
                expr("min(period) AS oldest_period"),
            )
            .selectExpr(
                "form", "date(window.start) AS week_start", "* EXCEPT (form, window)"
            )
        )
        return start_upsert_stream(weekly_stats_df, self._table, interval)

    def read(self) -> DataFrame:
        return self._table.read()


class FormPairing:
    """Tracks whether each company filed both quarterly forms, and did so within ``PAIRING_INTERVAL``.

    The streams are unioned and aggregated to avoid a stream-stream join, so the state holds two
    timestamps per company and quarter instead of every unmatched row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            spark, folder, ["company_id", "year", "quarter"], QUARTER_PARTITION_EXPR
        )

    def start(self, streams: Forms, interval: str | None = None) -> StreamingQuery:
        status = first_matching_rule(
            ra_only=isnull("oz_first_at"),
            oz_only=isnull("ra_first_at"),
            together=expr(
                f"abs(ra_first_at - oz_first_at) <= INTERVAL {PAIRING_INTERVAL}"
            ),
            otherwise="apart",
        )
        pairs_df = (
            select_form_metadata(
                filter_labelled({form: streams[form] for form in (RA, OZ)})
            )
            .filter("company_id IS NOT NULL AND submitted_at IS NOT NULL")
            .groupBy("company_id", calendar_quarter_index().alias("quarter_index"))
            .agg(
                expr(f"min(IF(form = '{RA.name}', submitted_at, NULL)) AS ra_first_at"),
                expr(f"min(IF(form = '{OZ.name}', submitted_at, NULL)) AS oz_first_at"),
            )
            .select("company_id", *year_and_quarter(), "ra_first_at", "oz_first_at")
            .withColumn("status", status)
        )
        return start_upsert_stream(pairs_df, self._table, interval)

    def read(self) -> DataFrame:
        return self._table.read()


class LatestRegistry:
    """Maintains the latest entry (highest row number) per INN, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = KeyedTable(spark, f"{folder}/entries", ["inn"])
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine/rows", get_schema_ddl("registry")
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start one query to upsert entries and another to quarantine rows with a malformed INN."""
        checkpoint_path = f"{self._folder}/quarantine/checkpoint"
        return [
            start_upsert_stream(last_entry_per_inn(stream_df), self._table, interval),
            start_foreach_batch(
                malformed_inns(stream_df),
                self.quarantine.append,
                checkpoint_path,
                interval,
            ),
        ]

    def read(self) -> DataFrame:
        return self._table.read()
