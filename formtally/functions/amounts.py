"""Arithmetic and string formatting for amounts.

Amounts stay exact decimals through every sum and comparison, so results do not depend on
partitioning. They are cast to double only for output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, expr, lit, when
from pyspark.sql.types import DecimalType

from formtally.catalog import Form

# Fitted values below this magnitude are treated as floating-point error.
ZERO_TOLERANCE = 1e-9


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning zero if there are no non-null values."""
    return coalesce_zero(F.sum(amount))


def sum_form_fields(form: Form) -> Column:
    """Sum all numbered fields within a form row, treating nulls as zero."""
    return expr(_add_pairwise([f"coalesce({field}, 0)" for field in form.fields]))


def _add_pairwise(terms: list[str]) -> str:
    """Build a balanced SQL sum, since Spark widens a decimal by one digit per nested addition."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_add_pairwise(terms[:mid])} + {_add_pairwise(terms[mid:])})"


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning null unless the denominator is positive.

    Both are cast to double because dividing high-precision decimals keeps only a few places.
    """
    return expr(
        f"CASE WHEN {denominator} > 0 THEN double({numerator}) / double({denominator}) END"
    )


def snap_to_zero(value: Column) -> Column:
    """Replace values whose magnitude is below ``ZERO_TOLERANCE`` with zero."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def format_trimmed_decimal(amount: str = "value") -> Column:
    """Format a decimal without trailing zeros: ``5``, ``0.25``. Its scale must be positive."""
    return expr(f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM string({amount})))")


def format_min_one_decimal(amount: str = "value") -> Column:
    """Format like ``format_trimmed_decimal``, but keep at least one place: ``5.0``, ``0.25``."""
    trimmed = expr(f"trim(TRAILING '0' FROM string({amount}))")
    return concat(trimmed, when(trimmed.endswith("."), "0").otherwise(""))


def format_two_decimals(amount: str = "value") -> Column:
    """Format an amount with exactly two decimal places: ``5.00``, ``0.25``."""
    return expr(f"string(CAST({amount} AS DECIMAL(38, 2)))")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Intended as the last step of a query."""
    return df.selectExpr(
        *(
            (
                f"double(`{field.name}`) AS `{field.name}`"
                if isinstance(field.dataType, DecimalType)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )
