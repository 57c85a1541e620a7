"""Reporting ranges, quarter labels and quarter arithmetic.

A *quarter index* counts calendar quarters from year 0, so the previous quarter is ``index - 1``
and a span of quarters is a ``range``.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, isnotnull, lit, quarter, when, year

from formtally.catalog import Form

# Default start date of a report (inclusive).
DEFAULT_START = date(2019, 3, 1)


def quarter_index_of(day: date) -> int:
    """Return the index of the calendar quarter containing the date."""
    return 4 * day.year + (day.month - 1) // 3


def quarter_start(index: int) -> date:
    """Return the first day of the quarter with the given index."""
    return date(index // 4, 3 * (index % 4) + 1, 1)


def quarters_between(start: date, end: date) -> range:
    """Return quarter indexes from start to end, inclusive; empty if the quarters are reversed."""
    return range(quarter_index_of(start), quarter_index_of(end) + 1)


@dataclass(frozen=True)
class DateRange:
    """A half-open date range, ``start <= period < end``. None leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def of_quarters(cls, quarters: range) -> "DateRange":
        """Create a date range that fully covers the given quarters."""
        return cls(quarter_start(quarters.start), quarter_start(quarters.stop))

    def with_defaults(self, today: date | None = None) -> "DateRange":
        """Default missing bounds to ``DEFAULT_START`` and day 1 of this quarter's last month."""
        this_quarter = quarter_start(quarter_index_of(today or date.today()))
        default_end = this_quarter.replace(month=this_quarter.month + 2)
        return DateRange(self.start or DEFAULT_START, self.end or default_end)

    def contains(self, date_col: str = "period") -> Column:
        """Build a range predicate that can be pushed down to Parquet and JDBC scans."""
        predicate = lit(True)
        if self.start:
            predicate &= col(date_col) >= self.start
        if self.end:
            predicate &= col(date_col) < self.end
        return predicate

    @property
    def quarters(self) -> range:
        """The quarter indexes reported for this range, including the one containing ``end``."""
        if self.start is None or self.end is None:
            raise ValueError("only a range with both bounds has a list of quarters")
        return quarters_between(self.start, self.end)


def year_of(date_col: Column | str = "period") -> Column:
    """Extract the calendar year of a date column as a bigint."""
    return year(date_col).cast("bigint")


def calendar_quarter_label(date_col: Column | str = "period") -> Column:
    """Return the calendar quarter label, ``Q1`` to ``Q4``, for a date in any month."""
    return concat(lit("Q"), quarter(date_col))


def has_report_quarter(form: Form) -> Column:
    """Return true if the row's period maps to a report quarter, otherwise false or null."""
    return isnotnull("period") if form.annual else expr("month(period) % 3 = 0")


def is_off_quarter(form: Form) -> Column:
    """Return true for quarterly form rows dated outside the last month of their quarter."""
    return isnotnull("period") & ~has_report_quarter(form)


def report_quarter_label(form: Form) -> Column:
    """Return a row's report quarter label: Q4 for annual forms, null for off-quarter rows."""
    return (
        lit("Q4")
        if form.annual
        else when(has_report_quarter(form), calendar_quarter_label())
    )


def calendar_quarter_index(date_col: str = "period") -> Column:
    """Return the calendar quarter index of a date column."""
    return expr(f"4 * year({date_col}) + quarter({date_col}) - 1")


def report_quarter_index(form: Form) -> Column:
    """Return the report quarter index, assuming the row has a report quarter."""
    return expr("4 * year(period) + 3") if form.annual else calendar_quarter_index()


def quarter_index_from_labels() -> Column:
    """Compute the index from the ``year`` and ``quarter`` columns; null if either is null."""
    return expr("int(4 * year + int(substring(quarter, 2)) - 1)")


def year_and_quarter(index_sql: str = "quarter_index") -> list[Column]:
    """Derive the ``year`` and ``quarter`` columns from a quarter index SQL expression."""
    return [
        expr(f"bigint(shiftright({index_sql}, 2)) AS year"),
        expr(f"concat('Q', pmod({index_sql}, 4) + 1) AS quarter"),
    ]


def index_array(indexes: range) -> Column:
    """Convert a range to an array column to explode. Unlike sequence(), supports empty ranges."""
    return expr(f"slice(sequence({indexes.start}, {indexes.stop}), 1, {len(indexes)})")
