"""Registry CSV I/O, for a single file or a directory of part files with the same header.

Both readers return ``row_no, hash, inn`` with values as strings and empty fields as null.
``row_no`` is a (file, sequence) pair that sorts by part file name, then by position in the file.
``ragged_record`` holds the raw text of a record with too many or too few fields. Unless it is only
short, such a record is flagged ``misaligned``: its values may be in the wrong columns.

Large files are split across tasks, even with multiline values (see ``csv_records``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formtally.errors import InputError
from formtally.functions.csv_text import split_line
from formtally.functions.text import is_blank
from formtally.sources.csv_files import write_csv
from formtally.storage.workspace import materialize, materialize_with_metric

# Registry header: row number, reference, parent, name, classifier code, taxpayer number.
REGISTRY_HEADER = ("", "Ссылка", "Родитель", "Наименование", "КодПоОКПО", "ИНН")
HASH_POSITION, INN_POSITION = 1, 5
HASH_HEADING = REGISTRY_HEADER[HASH_POSITION]
INN_HEADING = REGISTRY_HEADER[INN_POSITION]


def write_registry(
    registry: DataFrame, path: str, *, single_file: bool = False
) -> None:
    """Publish a registry table in the CSV format that the exports read."""
    sorted_df = registry.select(
        "row_no", "hash", "parent", "name", "okpo", "inn"
    ).orderBy("row_no")
    write_csv(sorted_df, REGISTRY_HEADER, path, single_file=single_file)
