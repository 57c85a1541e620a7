"""Intermediate tables on shared storage, for jobs where every step is as large as the corpus.

A materialized step survives executor loss, so its upstream shuffle files are released immediately.
Peak disk usage then depends on the largest step rather than the sum of all steps.
"""

from pyspark.sql import DataFrame

from formtally.storage.files import Location
from formtally.storage.workspace import releasing_shuffles, create_work_folder

_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Rows can be several megabytes, so check the page size sooner than the default 100 rows.
    "parquet.page.size.row.check.min": "2",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a table that lasts until the application ends, and read it back."""
    return _write_and_read(df, create_work_folder(df.sparkSession, "corpus"))


class Scratch:
    """Context manager for temporary tables, which are deleted on exit or when discarded."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, Location] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.discard(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a new temporary table and read it back."""
        folder = create_work_folder(df.sparkSession, "scratch")
        table = _write_and_read(df, folder)
        self._folders[table] = Location(df.sparkSession, folder)
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")
