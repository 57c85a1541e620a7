"""Parallel JDBC reads of the input tables from a relational database."""

from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from formtally.catalog import FORMS
from formtally.errors import InputError
from formtally.operators.running import running_totals
from formtally.sources.schemas import TABLE_COLUMNS
from formtally.storage.workspace import materialize_with_metric

CONNECTIONS = 16

# Form tables are named differently in the database. Other tables are keyed by their first column.
_FORM_TABLES = {form.name: form.database_table for form in FORMS}
_FORM_KEY = "companyId"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits the concurrent reads per table."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = CONNECTIONS

    def __post_init__(self) -> None:
        if self.connections < 1:
            raise ValueError("a database needs at least one connection")

    @classmethod
    def mysql(
        cls,
        host: str,
        port: int,
        user: str,
        password: str | None,
        name: str,
        connections: int = CONNECTIONS,
    ) -> "Database":
        """Build settings for a MySQL server. The JDBC driver must be on Spark's classpath."""
        options = "characterEncoding=UTF-8&useCursorFetch=true&zeroDateTimeBehavior=CONVERT_TO_NULL"
        return cls(
            f"jdbc:mysql://{host}:{port}/{name}?{options}", user, password, connections
        )

    @property
    def properties(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        auth_properties = {key: value for key, value in credentials.items() if value}
        return {"fetchsize": "10000", "preferTimestampNTZ": "true", **auth_properties}


class _RangeBoundary(NamedTuple):
    """A partition boundary in a table ordered by key ``column``, then period, with nulls first."""

    column: str
    key: int | None
    period: date | None

    def before(self) -> str:
        lower = (
            "1 = 0"
            if self.key is None
            else f"{self.column} < {self.key} OR {self._null}"
        )
        if self.period is None:
            return lower
        return f"{lower} OR {self._same} AND (period < {{d '{self.period}'}} OR period IS NULL)"

    def onwards(self) -> str:
        higher = (
            f"NOT ({self._null})" if self.key is None else f"{self.column} > {self.key}"
        )
        period_filter = (
            "" if self.period is None else f" AND period >= {{d '{self.period}'}}"
        )
        return f"{higher} OR {self._same}{period_filter}"

    @property
    def _null(self) -> str:
        return f"{self.column} IS NULL"

    @property
    def _same(self) -> str:
        return self._null if self.key is None else f"{self.column} = {self.key}"


class DatabaseReader:
    """Reads each table in index-friendly key ranges balanced by row count."""

    def __init__(self, spark: SparkSession, database: Database):
        self._spark = spark
        self._database = database

    def read(self, table: str) -> DataFrame:
        """Read one partition per connection. Each row is read once, even with null or outlier keys."""
        db_table = _FORM_TABLES.get(table, table)
        column = (
            _FORM_KEY if table in _FORM_TABLES else next(iter(TABLE_COLUMNS[table]))
        )
        predicates = None
        if bounds := self._find_cuts(db_table, column):
            inner = (
                f"({low.onwards()}) AND ({high.before()})"
                for low, high in pairwise(bounds)
            )
            predicates = [bounds[0].before(), *inner, bounds[-1].onwards()]
        return self._scan(db_table, predicates=predicates).withColumnRenamed(
            _FORM_KEY, "company_id"
        )

    def _find_cuts(self, table: str, column: str) -> list[_RangeBoundary]:
        """Compute partition boundaries from database row counts, splitting skewed form keys by period."""
        num_partitions = self._database.connections
        if num_partitions == 1:
            return []
        counts, total = materialize_with_metric(
            self._rows_per_key(table, column), F.sum("n")
        )
        if not total:
            return []
        # There are at most four hot keys per connection.
        is_hot = col("n") * 4 * num_partitions > total
        if column == _FORM_KEY and (
            hot_keys := [row.k for row in counts.filter(is_hot).collect()]
        ):
            counts = counts.filter(~is_hot).unionByName(
                self._rows_per_period(table, hot_keys)
            )
        cumulative_df = running_totals(counts, [], ["k", "period"], {"through": "n"})
        num_bounds = f"int(ceil({num_partitions} * through / {total}) - ceil({num_partitions} * (through - n) / {total}))"
        bounds_df = cumulative_df.selectExpr(
            "through", "k", "period", f"explode(array_repeat(0, {num_bounds}))"
        )
        return [
            _RangeBoundary(column, row.k, row.period)
            for row in bounds_df.orderBy("through").collect()[1:]
        ]

    def _rows_per_key(self, table: str, column: str) -> DataFrame:
        bounds_query = (
            f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) extremes"
        )
        low, high = (int(bound or 0) for bound in self._scan(bounds_query).first())
        counts = self._scan(
            f"(SELECT {column} AS k, COUNT(*) AS n FROM {table} GROUP BY {column}) counts",
            column="k",
            lowerBound=low,
            upperBound=high,
            numPartitions=self._database.connections,
        )
        return counts.selectExpr(
            "bigint(k) AS k", "date(NULL) AS period", "bigint(n) AS n"
        )

    def _rows_per_period(self, table: str, keys: list[int | None]) -> DataFrame:
        predicate = " OR ".join(
            f"{_FORM_KEY} {'IS NULL' if k is None else f'= {k}'}" for k in keys
        )
        counts = self._scan(
            f"(SELECT {_FORM_KEY} AS k, period, COUNT(*) AS n FROM {table} WHERE {predicate} "
            f"GROUP BY {_FORM_KEY}, period) counts"
        )
        group_keys = expr("bigint(k) AS k"), expr("date(period) AS period")
        return counts.groupBy(*group_keys).agg(expr("sum(n) AS n"))

    def _scan(self, table: str, **partitioning) -> DataFrame:
        database = self._database
        try:
            return self._spark.read.jdbc(
                database.url, table, properties=database.properties, **partitioning
            )
        except (AnalysisException, Py4JJavaError) as error:
            raise InputError(f"cannot read {table} from the database") from error
