"""Helpers for reading tables as streams and for starting and awaiting streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from formtally.catalog import FORMS, Form
from formtally.errors import InputError
from formtally.sources.schemas import get_schema_ddl
from formtally.sources.tables import Tables
from formtally.storage.files import Location
from formtally.storage.keyed_table import KeyedTable

# Cap the micro-batch size so that little work is lost if a query stops during a large backlog.
MAX_FILES_PER_BATCH = 10_000

# State is unbounded without a watermark, so keep it on disk in RocksDB rather than on the heap and
# checkpoint only each batch's changes. Explicit session settings take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream ``<folder>/<table_name>.parquet``, which may be a landing folder or a single file.

    Existing files are validated first because a stream would silently read missing columns as null.
    """
    location = Location(spark, f"{folder}/{table_name}.parquet")
    if not location.exists():
        raise InputError(f"cannot read table {table_name} from {folder}")
    if not location.is_folder() or any(
        name[0] not in "._" for name in location.names()
    ):
        Tables(spark, folder).as_stored(table_name)
    reader = spark.readStream.schema(get_schema_ddl(table_name)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a folder or a glob, so match a single file with a glob.
    glob_pattern = folder + "/{" + location.name + "}"
    return reader.parquet(str(location) if location.is_folder() else glob_pattern)


def read_form_streams(
    spark: SparkSession,
    folder: str,
    *forms: Form,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> dict[Form, DataFrame]:
    """Return a streaming DataFrame for each given form, defaulting to all three forms."""
    return {
        form: read_stream(spark, folder, form.name, files_per_batch)
        for form in forms or FORMS
    }


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each batch's new or updated rows and its ID.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until it is stopped.
    Otherwise, it processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    conf = stream_df.sparkSession.conf
    unset_keys = [key for key in STATE_STORE_DEFAULTS if conf.get(key, None) is None]
    # A query copies the session config on start, so the original config can be restored afterwards.
    for key in unset_keys:
        conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        return writer.start(checkpointLocation=checkpoint_path)
    finally:
        for key in unset_keys:
            conf.unset(key)


def start_upsert_stream(
    aggregated_df: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Sync a table with a streaming aggregation by upserting only the groups that changed."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # This replayed batch is already committed, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()

    return start_foreach_batch(
        aggregated_df, upsert_batch, f"{table.path}/checkpoint", interval
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries: Sequence[StreamingQuery] = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
