"""Sync the loaded registry table with the registry file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, isnull

from formtally.functions.rules import first_matching_rule
from formtally.operators.registry import has_loadable_hash, last_entry_per_inn
from formtally.storage.files import Location
from formtally.storage.keyed_table import list_batch_ids
from formtally.storage.publish import publishing
from formtally.storage.workspace import materialize_with_metric


def compare_entries(existing: DataFrame, registry: DataFrame) -> DataFrame:
    """Diff the table against a registry file, returning ``inn, old_hash, new_hash, action``."""
    incoming = last_entry_per_inn(registry.filter(has_loadable_hash()))
    action = first_matching_rule(
        inserted=isnull("old_hash"),
        deleted=isnull("new_hash"),
        updated=expr("old_hash != new_hash"),
        otherwise="unchanged",
    )
    return (
        existing.selectExpr("inn", "hash AS old_hash")
        .join(incoming.selectExpr("inn", "hash AS new_hash"), "inn", "full")
        .withColumn("action", action)
    )


class RegistryTable:
    """The loaded registry table, with one hash per INN, and its change log.

    Each merge with changes publishes ``batch=N/entries`` and ``batch=N/changes`` in a single
    rename, so the table and its log are always consistent.
    """

    def __init__(self, spark: SparkSession, path: str, initial: DataFrame):
        """Open the table at ``path``, seeding it from ``initial`` if it does not exist."""
        self._spark = spark
        self._folder = Location(spark, path)
        if not list_batch_ids(self._folder):
            self._publish(0, initial.selectExpr("inn", "hash"), _empty_changes(initial))

    def entries(self) -> DataFrame:
        """Return the current ``inn, hash`` snapshot."""
        return self._spark.read.parquet(
            f"{self._folder}/batch={self._last_batch()}/entries"
        )

    def change_log(self) -> DataFrame:
        """Return all inserts, updates and deletes, each with its ``batch`` ID."""
        reader = self._spark.read.option("basePath", str(self._folder))
        return reader.parquet(f"{self._folder}/batch=*/changes")

    def merge(self, registry: DataFrame) -> DataFrame:
        """Sync the table to exactly match the file's loadable entries and return the diff."""
        is_changed = expr("action != 'unchanged'")
        diff_df, change_count = materialize_with_metric(
            compare_entries(self.entries(), registry), count_if(is_changed)
        )
        if change_count:
            entries = diff_df.filter("action != 'deleted'").selectExpr(
                "inn", "new_hash AS hash"
            )
            self._publish(self._last_batch() + 1, entries, diff_df.filter(is_changed))
        return diff_df

    def _last_batch(self) -> int:
        return list_batch_ids(self._folder)[-1]

    def _publish(self, batch_id: int, entries: DataFrame, changes: DataFrame) -> None:
        with publishing(self._folder / f"batch={batch_id}", replace=False) as staging:
            entries.write.parquet(f"{staging}/entries")
            changes.write.parquet(f"{staging}/changes")


def _empty_changes(entries: DataFrame) -> DataFrame:
    columns = ["inn", "hash AS old_hash", "hash AS new_hash", "'unchanged' AS action"]
    return entries.selectExpr(*columns).filter("false")
