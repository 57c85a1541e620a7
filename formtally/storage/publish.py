"""Atomic publishing: stage the output next to the target, then rename it into place.

Existing data is never deleted. Replaced output is moved to a sibling ``_replaced`` folder so that
a bad run can be rolled back manually.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from formtally.session import run_concurrently
from formtally.storage.files import Location

# Spark's readers skip names that start with an underscore.
BACKUP_FOLDER = "_replaced"
STAGING_PREFIX = "_draft-"

# Called with the path of the fully staged output. Raising an exception aborts publishing.
ValidationCallback = Callable[[str], None]


@contextmanager
def draft_folder(beside: Location) -> Iterator[Location]:
    """Yield a new staging folder on the same file system as ``beside`` and delete it on exit."""
    folder = beside.parent / f"{STAGING_PREFIX}{uuid.uuid4().hex}"
    folder.make_folder()
    try:
        yield folder
    finally:
        folder.remove()


def validate_target(target: Location, replace: bool) -> None:
    """Raise if the target exists, unless ``replace`` is set and it looks like previous output."""
    if not target.exists():
        return
    if not replace:
        raise FileExistsError(f"{target} already exists and is never overwritten")
    if target.is_folder() and (target / "_SUCCESS").exists():
        return
    if not all(name.startswith(("part-", "_", ".")) for name in target.names()):
        raise FileExistsError(f"{target} holds files that are not earlier output")


@contextmanager
def publishing(
    target: Location, replace: bool = True, approve: ValidationCallback | None = None
) -> Iterator[Location]:
    """Yield a staging path that is renamed to the target only if the block succeeds."""
    validate_target(target, replace)
    with draft_folder(target) as staging_folder:
        staging_path = staging_folder / "output"
        yield staging_path
        if approve:
            approve(str(staging_path))
        if replace and target.exists():
            _replace_with_rollback(staging_path, target)
        else:
            staging_path.move_to(target)


def _replace_with_rollback(staging_path: Location, target: Location) -> None:
    """Back up the target and replace it with the staged output, restoring it on failure."""
    timestamp = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    backup_path = target.parent / f"{BACKUP_FOLDER}/{target.name}-{timestamp}"
    target.move_to(backup_path)
    try:
        staging_path.move_to(target)
    finally:
        if not target.exists():
            backup_path.move_to(target)


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` as a Parquet table, replacing any previous version, and read it back."""
    spark = df.sparkSession
    with publishing(Location(spark, path)) as staging_path:
        df.write.partitionBy(*partition_by).parquet(str(staging_path))
    return (
        spark.read.schema(df.schema)
        .parquet(path)
        .selectExpr(*map(_quote_identifier, df.columns))
    )


def publish_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Publish the tables concurrently, each to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    published_dfs = run_concurrently(
        spark, lambda name: publish_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, published_dfs))


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"
