"""Lossless reading and writing of standard CSV."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from formtally.storage.files import Location
from formtally.storage.publish import ValidationCallback, publishing

# By default, Spark escapes quotes with a backslash, trims values, and quotes empty strings and a
# leading "#". A newline is always quoted, so it is safe to use as the comment character.
_WRITE_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "comment": "\n",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# charToEscapeQuoteEscaping defaults to NUL, which would strip NULs from quoted values.
PARSE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Most readers cannot split a part file with multiline values, so cap each one at roughly 1 GB.
ROWS_PER_PART = 5_000_000

# Every record repeats its company and metric, so uncompressed output is tens of times the source
# size. Higher gzip levels are much slower and save little extra space.
COMPRESSIONS = {
    "none": {},
    "gzip": {"compression": "gzip", "zlib.compress.level": "FOUR"},
}

_PART_FILE = re.compile(r"part-(\d+)-.*c(\d+)\.\w+")
_NEEDS_QUOTES = re.compile(r'[",\r\n]')


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return an RFC 4180 reader that uses one task per file; ``CsvRecords`` splits large files."""
    return spark.read.options(**PARSE_OPTIONS, multiLine=True)


def compression_options(compression: str, single_file: bool = False) -> dict[str, str]:
    """Return writer options for a codec in ``COMPRESSIONS``; readers infer it from the file name."""
    if compression not in COMPRESSIONS:
        raise ValueError(
            f"unknown compression {compression!r}: choose {' or '.join(COMPRESSIONS)}"
        )
    if single_file and compression != "none":
        raise ValueError(
            "compression is for a folder of parts: a single file is plain text"
        )
    return COMPRESSIONS[compression]


def write_csv(
    df: DataFrame,
    header: Sequence[str],
    path: str,
    *,
    rows_per_part: int = ROWS_PER_PART,
    single_file: bool = False,
    compression: str = "none",
    approve: ValidationCallback | None = None,
) -> None:
    """Publish rows in order as UTF-8 CSV with minimal quoting, overwriting existing output.

    The output is a single file or a directory of numbered part files, each with a header. Each
    non-empty task writes a part file and rolls over to a new one every ``rows_per_part`` rows. A
    single directory rename publishes all parts. ``compression`` applies to each part file.
    """
    writer = df.toDF(*header).write.format("csv")
    writer = writer.options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_part)
    writer = writer.options(**compression_options(compression, single_file))
    with publishing(Location(df.sparkSession, path), approve=approve) as staging:
        if single_file:
            save_as_one_file(
                writer, staging, opening=",".join(map(_quote_if_needed, header)) + "\n"
            )
        else:
            writer.option("header", True).save(str(staging))


def save_as_one_file(
    writer: DataFrameWriter, staging: Location, opening: str = ""
) -> None:
    """Write part files in parallel, then concatenate their bytes in task and file number order."""
    parts_dir = staging.parent / "parts"
    writer.option("compression", "none").save(str(parts_dir))
    parts = filter(None, map(_PART_FILE.fullmatch, parts_dir.names()))
    names = [
        part[0] for part in sorted(parts, key=lambda part: (int(part[1]), int(part[2])))
    ]
    (parts_dir / "opening").write_text(opening)
    merged_file = parts_dir / "joined"
    merged_file.join_from([parts_dir / name for name in ("opening", *names)])
    merged_file.move_to(staging)


def _quote_if_needed(heading: str) -> str:
    return (
        '"' + heading.replace('"', '""') + '"'
        if _NEEDS_QUOTES.search(heading)
        else heading
    )
