"""Readers and writers for the two report formats: standard CSV and fully quoted records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    nullif,
    replace,
    split,
    substring_index,
    when,
)

from formtally.errors import InputError
from formtally.functions.amounts import format_two_decimals
from formtally.functions.csv_text import (
    NULL_MARKER,
    backslash_escape,
    quote_or_mark_null,
)
from formtally.operators.skew import estimated_bytes, max_split_bytes
from formtally.sources.csv_files import (
    ROWS_PER_PART,
    compression_options,
    csv_reader,
    save_as_one_file,
    write_csv,
)
from formtally.sources.csv_records import CsvRecords
from formtally.storage.files import Location
from formtally.storage.publish import ValidationCallback, publishing

# Report columns in output order, mapped to the headers that downstream consumers expect.
REPORT_HEADINGS = {
    "hash": "ОрганизацияСсылка",
    "name": "ОрганизацияНазвание",
    "inn": "ОрганизацияИНН",
    "year": "Год",
    "quarter": "Период",
    "metric": "Показатель",
    "value": "Значение",
}
REPORT_COLUMNS = tuple(REPORT_HEADINGS)

_FILE_SCHEMA = ", ".join(
    f"`{heading}` {'bigint' if column in ('inn', 'year') else 'string'}"
    for column, heading in REPORT_HEADINGS.items()
)

# For files of up to this many splits, parsing in one task is faster than splitting first.
SPLITS_PER_TASK = 16


def with_headings(report: DataFrame) -> DataFrame:
    """Select the seven report columns in order and rename them to their published headers."""
    return report.select(*REPORT_COLUMNS).toDF(*REPORT_HEADINGS.values())


def write_report_csv(
    report: DataFrame, path: str, formatted_value: Column, **options
) -> None:
    """Publish a report as CSV with a header, overwriting existing output; see ``write_csv``."""
    df = report.select(*REPORT_COLUMNS).withColumn("value", formatted_value)
    write_csv(df, list(REPORT_HEADINGS.values()), path, **options)


def read_report_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Read published CSV reports, keeping ``value`` as the original string.

    Regular part files are parsed by one task each. A large single file is split across tasks.
    """
    df = (
        csv_reader(spark)
        .schema(_FILE_SCHEMA)
        .csv(list(paths), header=True, enforceSchema=False)
    )
    if _has_large_file(df, paths):
        records = CsvRecords(spark, *paths)
        if records.header() != df.columns:
            raise InputError(f"{', '.join(paths)} does not have the header of a report")
        cast_exprs = (
            col("fields")[i].try_cast(dtype) for i, (_, dtype) in enumerate(df.dtypes)
        )
        df = records.rows(len(REPORT_COLUMNS)).select(*cast_exprs)
    return df.toDF(*REPORT_COLUMNS).fillna("", ["hash", "name"])


def escape_free_text(df: DataFrame) -> DataFrame:
    """Escape ``hash`` and ``name`` for ``write_quoted_records``; no other column needs escaping."""
    return df.withColumns(
        {column: backslash_escape(column) for column in ("hash", "name")}
    )


def write_quoted_records(
    report: DataFrame,
    path: str,
    *,
    rows_per_part: int = ROWS_PER_PART,
    single_file: bool = False,
    compression: str = "none",
    approve: ValidationCallback | None = None,
) -> None:
    """Publish an escaped report as fully quoted, headerless records; never overwrites."""
    fields = [*REPORT_COLUMNS[:-1], format_two_decimals()]
    records = report.select(
        concat_ws(",", *map(quote_or_mark_null, fields)).alias("record")
    )
    writer = records.write.format("text").option("maxRecordsPerFile", rows_per_part)
    writer = writer.options(**compression_options(compression, single_file))
    with publishing(
        Location(report.sparkSession, path), replace=False, approve=approve
    ) as staging:
        if single_file:
            save_as_one_file(writer, staging)
        else:
            writer.save(str(staging))


def read_quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a fully quoted file into a ``record`` column, with each record exactly as written.

    A line feed inside a value always follows a backslash, so one that follows a quote or the null
    marker terminates a record. The scan splits on the quote terminator, which keeps uncompressed
    files splittable. The short runs of null-valued records in between are split afterwards.
    """
    chunk = col("value")
    restored = concat(chunk, when(chunk.endswith("\n"), "").otherwise('"'))
    # The file cannot contain NUL, so it is a safe delimiter for records ending in the null marker.
    split_records = split(replace(restored, lit("N\n"), lit("N\0")), "\0")
    records = explode(
        when(chunk.contains("\n"), split_records).otherwise(array(restored))
    )
    chunks_df = spark.read.text(path, lineSep='"\n')
    return chunks_df.select(records.alias("record")).filter("record != ''")


def quoted_record_value() -> Column:
    """Extract the value (last field) of ``record`` as a string, or null for the null marker."""
    field = nullif(substring_index("record", ",", -1), lit(NULL_MARKER))
    return btrim(field, lit('"'))


def _has_large_file(df: DataFrame, paths: tuple[str, ...]) -> bool:
    max_bytes = SPLITS_PER_TASK * max_split_bytes(df)
    if estimated_bytes(df) <= max_bytes:
        return False
    files = df.sparkSession.read.load(list(paths), "binaryFile")
    return not files.filter(f"length > {max_bytes}").isEmpty()
