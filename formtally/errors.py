"""Input validation errors and the check that enforces strict mode."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 5


class InputError(ValueError):
    """A required table, column or file is missing or unreadable."""


class RefusedRowsError(InputError):
    """A strict run found invalid rows that a lenient run would have skipped or quarantined."""


def fail_on_rows(rejected_by_table: Mapping[str, DataFrame]) -> None:
    """Raise ``RefusedRowsError`` with example rows if any of the DataFrames is non-empty.

    This runs as a separate action because Spark prunes unused assertion columns.
    """
    for name, df in rejected_by_table.items():
        if examples := df.take(MAX_ERROR_EXAMPLES):
            details = "".join(
                f"\n  {example.asDict(recursive=True)}" for example in examples
            )
            raise RefusedRowsError(f"refused rows in {name}, for example:{details}")
