"""An append-only Parquet table with exactly-once writes per batch ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formtally.storage.files import Location
from formtally.storage.publish import publishing


class AppendTable:
    """Stores each batch in a ``batch=N`` directory, committed by an atomic rename."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._schema = schema
        self._partition_by = partition_by
        self._folder = Location(spark, path)

    def folder_of(self, batch_id: int) -> Location:
        return self._folder / f"batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        return self.folder_of(batch_id).exists()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if it has already been committed."""
        if not self.has(batch_id):
            with publishing(self.folder_of(batch_id), replace=False) as staging:
                df.write.partitionBy(*self._partition_by).parquet(str(staging))

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        if not self._folder.exists():
            return self._spark.createDataFrame([], self._schema)
        return (
            self._spark.read.schema(self._schema)
            .parquet(str(self._folder))
            .drop("batch")
        )
