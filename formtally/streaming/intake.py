"""Streaming ingestion of form rows, with invalid-row quarantine or exact deduplication."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, to_date, trunc
from pyspark.sql.streaming import StreamingQuery

from formtally.catalog import FORMS, Form
from formtally.functions.amounts import sum_form_fields
from formtally.functions.periods import is_off_quarter, year_of
from formtally.functions.rules import first_matching_rule
from formtally.operators.forms import (
    Forms,
    mark_orphans,
    map_and_union_forms,
    find_unknown_ids,
)
from formtally.sources.schemas import get_schema_ddl
from formtally.storage.append_table import AppendTable
from formtally.storage.publish import draft_folder
from formtally.storage.workspace import materialized
from formtally.streaming.runtime import start_foreach_batch


class FormIngestion:
    """Routes each form's rows to an accepted table, or to a quarantine table with a ``status``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.accepted = {
            form: AppendTable(
                spark, f"{folder}/accepted/{form.name}", get_schema_ddl(form.name)
            )
            for form in FORMS
        }
        self.quarantine = {
            form: AppendTable(
                spark,
                f"{folder}/quarantine/{form.name}",
                f"{get_schema_ddl(form.name)}, status string",
            )
            for form in FORMS
        }

    def start(
        self, companies_df: DataFrame, streams: Forms, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start one query per form that writes each incoming row unchanged and exactly once."""
        return [
            start_foreach_batch(
                stream_df,
                partial(self._store, form, companies_df),
                f"{self._folder}/checkpoint/{form.name}",
                interval,
            )
            for form, stream_df in streams.items()
        ]

    def totals(self) -> DataFrame:
        """Return stored row counts and field totals by form, status and reporting year."""

        def aggregate_by_status_and_year(
            form: Form, accepted_df: DataFrame
        ) -> DataFrame:
            return (
                accepted_df.selectExpr("*", "'accepted' AS status")
                .unionByName(self.quarantine[form].read())
                .groupBy("status", year_of().alias("year"))
                .agg(
                    expr("count(*) AS row_count"),
                    F.sum(sum_form_fields(form)).alias("field_total"),
                )
            )

        return map_and_union_forms(
            {form: table.read() for form, table in self.accepted.items()},
            aggregate_by_status_and_year,
        )

    def _store(
        self, form: Form, companies_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Write the batch once, partitioned by status, then move each partition to its table."""
        accepted = self.accepted[form]
        quarantine = self.quarantine[form]
        if quarantine.has(batch_id):
            return
        status = first_matching_rule(
            unknown_company=col("orphan"),
            no_period=isnull("period"),
            off_quarter=is_off_quarter(form),
            otherwise="accepted",
        )
        with draft_folder(quarantine.folder_of(batch_id)) as staging_folder:
            staging_path = staging_folder / "rows"
            with materialized(
                find_unknown_ids(batch_df, companies_df)
            ) as unknown_ids_df:
                classified_df = mark_orphans(batch_df, unknown_ids_df).withColumn(
                    "status", status
                )
                classified_df.drop("orphan").write.parquet(
                    str(staging_path), partitionBy="status"
                )
            accepted_partition = staging_path / "status=accepted"
            if accepted.has(batch_id):
                accepted_partition.remove()
            elif accepted_partition.exists():
                accepted_partition.move_to(accepted.folder_of(batch_id))
            staging_path.move_to(quarantine.folder_of(batch_id))


class DeduplicatedTable:
    """A table of form rows deduplicated on all columns, including ``submitted_at``.

    Batches are deduplicated against the table itself, which avoids copying every row into the state
    store. Duplicates share a submission time, so the table is sorted by it and partitioned by its
    ``time_unit``, such as ``day`` or ``month``, with a separate partition for null timestamps.
    Each batch is compared only with its own partitions and time range.
    """

    def __init__(
        self, spark: SparkSession, folder: str, form: Form, time_unit: str = "month"
    ):
        self._folder = folder
        schema = f"{get_schema_ddl(form.name)}, submitted string"
        self._table = AppendTable(spark, f"{folder}/rows", schema, ["submitted"])
        submitted_date = to_date("submitted_at")
        partition_date = (
            submitted_date if time_unit == "day" else trunc(submitted_date, time_unit)
        )
        self._partition = coalesce(partition_date.cast("string"), lit("untimed"))

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            stream_df, self.add, f"{self._folder}/checkpoint", interval
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's distinct rows that are not already in the table."""
        new_df = batch_df.distinct()
        if batch_id > 0:
            join_condition = " AND ".join(
                f"new.{column} <=> old.{column}" for column in batch_df.columns
            )
            existing_df = self.possible_copies(batch_df)
            new_df = new_df.alias("new").join(
                existing_df.alias("old"), expr(join_condition), "left_anti"
            )
        partitioned_df = new_df.withColumn("submitted", self._partition).hint(
            "rebalance", "submitted"
        )
        self._table.append(
            partitioned_df.sortWithinPartitions("submitted", "submitted_at"), batch_id
        )

    def read(self) -> DataFrame:
        """Return all distinct rows ingested so far."""
        return self._table.read().drop("submitted")

    def possible_copies(self, batch_df: DataFrame) -> DataFrame:
        """Return duplicate candidates: stored rows within the batch's submission time ranges."""
        time_ranges_df = batch_df.groupBy(self._partition).agg(
            expr("string(min(submitted_at))"), expr("string(max(submitted_at))")
        )
        range_template = (
            "submitted_at BETWEEN TIMESTAMP_NTZ '{}' AND TIMESTAMP_NTZ '{}'"
        )
        predicates_by_partition = {
            partition: (
                range_template.format(earliest, latest)
                if earliest
                else "submitted_at IS NULL"
            )
            for partition, earliest, latest in time_ranges_df.collect()
        }
        return (
            self._table.read()
            .filter(col("submitted").isin(*predicates_by_partition))
            .filter(" OR ".join(predicates_by_partition.values()) or "false")
            .drop("submitted")
        )
