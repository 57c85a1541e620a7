"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from formtally.storage.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="formtally-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared root that is deleted when the application exits."""
    folder = Location(
        spark, f"{get_shared_root(spark)}/formtally-{label}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    folder.remove_on_exit()
    return str(folder)


def resolve_output_path(
    spark: SparkSession, output_path: str | None, label: str
) -> str:
    """Return ``output_path`` if provided, otherwise a path in a new work folder."""
    return output_path or f"{create_work_folder(spark, label)}/{label}"


def materialize(
    rows: DataFrame, options: Mapping[str, int | str] | None = None
) -> DataFrame:
    """Write the DataFrame to a work folder and read it back, so that it is computed only once.

    This truncates the lineage, freezes partitioning-dependent values, and gives the optimizer
    accurate size statistics. ``options`` are passed to the Parquet writer.
    """
    return _write_and_read(
        rows, create_work_folder(rows.sparkSession, "rows"), **options or {}
    )


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so that long-running streams do not leak files."""
    folder = create_work_folder(rows.sparkSession, "rows")
    try:
        yield _write_and_read(rows, folder)
    finally:
        Location(rows.sparkSession, folder).remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each query's shuffle files as soon as it finishes."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def _write_and_read(rows: DataFrame, folder: str, **options: int | str) -> DataFrame:
    rows.write.options(**options).parquet(f"{folder}/table")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/table")
