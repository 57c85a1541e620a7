"""A Parquet table that supports keyed upserts, applying each batch ID exactly once."""

import json
import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number
from pyspark.sql.types import StructType

from formtally.errors import InputError
from formtally.storage.files import Location
from formtally.storage.publish import draft_folder

BATCHES_PER_SNAPSHOT = 16

# Partition expression for tables whose keys include year and quarter.
QUARTER_PARTITION_EXPR = "concat(year, quarter)"

_BATCH_FOLDER_PATTERN = re.compile(r"batch=(\d+)")
_MANIFEST_FILE = "_contents.json"


def list_batch_ids(folder: Location) -> list[int]:
    """Return the IDs of the published ``batch=N`` subfolders in ascending order."""
    return sorted(
        int(match[1])
        for match in map(_BATCH_FOLDER_PATTERN.fullmatch, folder.names())
        if match
    )


class KeyedTable:
    """A merge-on-read table with one row per key. Key columns must not be null.

    ``partition`` is a low-cardinality SQL expression over the keys, whose values must be valid
    folder names. A batch reads and writes only the partitions that it has rows for.

    Each batch writes its changed rows to ``changes/batch=N``. The first batch, and any batch that
    brings a partition to the compaction threshold, instead writes its partitions in full to
    ``snapshots/batch=N``. A batch folder is published with a single rename and serves as its own
    commit marker, so data and commit state cannot diverge. It also contains a manifest listing the
    folders that make up each partition as of that batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition: str = "'all'",
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._partition = expr(partition).alias("part")
        self._batches_per_snapshot = batches_per_snapshot
        self._snapshots = Location(spark, f"{path}/snapshots")
        self._changes = Location(spark, f"{path}/changes")

    def applied_batches(self) -> list[int]:
        return sorted(list_batch_ids(self._snapshots) + list_batch_ids(self._changes))

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows. If ``only`` is given, filter by its keys and partitions."""
        if not (applied_ids := self.applied_batches()):
            raise InputError(f"no batch has been applied to {self.path}")
        manifest = self._contents_after(applied_ids[-1])
        if only is None:
            return self._read(manifest, {*manifest["snapshots"], *manifest["changes"]})
        partitions = {
            row.part for row in only.select(self._partition).distinct().collect()
        }
        return self._read(manifest, partitions, only)

    def upsert(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert rows by key. Return False without writing if the batch was already applied."""
        applied_ids = self.applied_batches()
        if batch_id in applied_ids:
            return False
        if batch_id < max(applied_ids, default=0):
            raise ValueError(
                f"batch {batch_id} is out of order: {self.path} has applied {applied_ids}"
            )
        empty_manifest = {
            "schema": df.schema.toNullable().jsonValue(),
            "snapshots": {},
            "changes": {},
        }
        manifest = (
            self._contents_after(applied_ids[-1]) if applied_ids else empty_manifest
        )
        with draft_folder(self._changes) as staging_folder:
            staging_path = self._write(df, staging_folder / "changed")
            partitions = [
                name.removeprefix("part=")
                for name in staging_path.names()
                if "=" in name
            ]
            changes = {
                part: [*manifest["changes"].get(part, []), batch_id]
                for part in partitions
            }
            needs_compaction = (
                max(map(len, changes.values()), default=0) >= self._batches_per_snapshot
            )
            if applied_ids and needs_compaction:
                changes_df = self.spark.read.parquet(str(staging_path)).drop("part")
                snapshot_df = self._overlay(
                    self._read(manifest, partitions), changes_df
                )
                staging_path = self._write(snapshot_df, staging_folder / "whole")
            target_folder = (
                self._snapshots
                if needs_compaction or not applied_ids
                else self._changes
            )
            if target_folder is self._snapshots:
                manifest["snapshots"] |= dict.fromkeys(partitions, [batch_id])
                changes = dict.fromkeys(partitions, [])
            manifest["changes"] |= changes
            (staging_path / _MANIFEST_FILE).write_text(json.dumps(manifest))
            staging_path.move_to(target_folder / f"batch={batch_id}")
        return True

    def _contents_after(self, batch_id: int) -> dict:
        folders = (
            base_path / f"batch={batch_id}"
            for base_path in (self._changes, self._snapshots)
        )
        return json.loads(
            (next(filter(Location.exists, folders)) / _MANIFEST_FILE).read_text()
        )

    def _write(self, df: DataFrame, staging_path: Location) -> Location:
        partitioned_df = df.select("*", self._partition).hint("rebalance", "part")
        partitioned_df.write.parquet(str(staging_path), partitionBy="part")
        return staging_path

    def _read(
        self, manifest: dict, partitions: Collection[str], only: DataFrame | None = None
    ) -> DataFrame:
        schema = (
            StructType.fromJson(manifest["schema"])
            .add("batch", "long")
            .add("part", "string")
        )

        def scan(base_path: Location) -> DataFrame:
            batches = manifest[base_path.name]
            paths = [
                f"{base_path}/batch={n}/part={p}"
                for p in partitions
                for n in batches.get(p, [])
            ]
            if not paths:
                return self.spark.createDataFrame([], schema).limit(0).drop("part")
            df = (
                self.spark.read.schema(schema)
                .option("basePath", str(base_path))
                .parquet(*paths)
            )
            df = df.filter(col("part").isin(*partitions)).drop("part")
            return df if only is None else df.join(only, self.keys, "left_semi")

        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch"))
        )
        latest_df = (
            scan(self._changes).withColumn("age", row_num).filter("age = 1").drop("age")
        )
        return self._overlay(scan(self._snapshots), latest_df).drop("batch")

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return changes_df.unionByName(base_df.join(changes_df, self.keys, "left_anti"))
