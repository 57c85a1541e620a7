"""A common interface for reading input tables from a Parquet directory or a database."""

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from formtally.catalog import FORMS, Form
from formtally.errors import InputError
from formtally.session import run_concurrently
from formtally.sources.database import Database, DatabaseReader
from formtally.sources.schemas import (
    AMOUNT,
    TABLE_COLUMNS,
    OPTIONAL_COLUMNS,
    WIDE_AMOUNT,
)
from formtally.storage.workspace import materialize

# A directory of ``<table>.parquet`` files or subdirectories, or database connection settings.
Source = str | Database


class Tables:
    """The input tables of a source, loaded lazily."""

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._source = source
        self._database = (
            DatabaseReader(spark, source) if isinstance(source, Database) else None
        )

    @cached_property
    def companies(self) -> DataFrame:
        """Companies as ``company_id, name, inn``, with the INN as an unparsed string."""
        return self.typed("companies").withColumnRenamed("id", "company_id")

    @cached_property
    def registry(self) -> DataFrame:
        """The current registry file as a table; ``row_no`` gives the file order."""
        return self.typed("registry")

    @cached_property
    def company_file(self) -> DataFrame:
        """The loaded registry: one ``hash`` per numeric ``inn``."""
        return self.typed("company_file")

    @cached_property
    def registry_lines(self) -> DataFrame:
        """Registry deliveries as raw CSV lines."""
        return self.typed("registry_lines")

    def form(self, form: Form) -> DataFrame:
        """Read one form table."""
        return self.typed(form.name)

    def forms(self, *forms: Form) -> dict[Form, DataFrame]:
        """Read the given form tables (all three by default), listing their files concurrently."""
        forms = forms or FORMS
        return dict(zip(forms, run_concurrently(self._spark, self.form, forms)))

    def rereadable(self, df: DataFrame) -> DataFrame:
        """Snapshot ``df`` for repeated reads if the source is a live database; else return it as is."""
        return materialize(df) if self._database else df

    def as_stored(self, table: str) -> DataFrame:
        """Read a table with its source schema, validating that the required columns exist."""
        df = self._database.read(table) if self._database else self._read_parquet(table)
        present = {column.lower() for column in df.columns} | OPTIONAL_COLUMNS
        if missing := [
            column for column in TABLE_COLUMNS[table] if column not in present
        ]:
            raise InputError(f"table {table} lacks the columns {', '.join(missing)}")
        return df

    def typed(self, table: str) -> DataFrame:
        """Read a table with exactly its declared columns, casting where source types differ."""
        df = self.as_stored(table)
        if df.dtypes == list(TABLE_COLUMNS[table].items()):
            return df
        source_types = {column.lower(): dtype for column, dtype in df.dtypes}
        return df.selectExpr(
            *(
                _build_cast_expr(column, source_types.get(column), dtype)
                for column, dtype in TABLE_COLUMNS[table].items()
            )
        )

    def _read_parquet(self, table: str) -> DataFrame:
        try:
            return self._spark.read.parquet(f"{self._source}/{table}.parquet")
        except AnalysisException as error:
            raise InputError(
                f"cannot read table {table} from {self._source}"
            ) from error


def _build_cast_expr(column: str, source_type: str | None, target_type: str) -> str:
    if target_type == AMOUNT and source_type != AMOUNT:
        target_type = WIDE_AMOUNT
    return f"CAST({column if source_type else 'NULL'} AS {target_type}) AS {column}"
