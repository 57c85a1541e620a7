"""Parse numbers from manually entered text, mainly taxpayer numbers (INNs)."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, nullif, regexp_extract, rlike, when

# Spark's trim() removes spaces only, but these values are also padded with tabs, line breaks and
# non-breaking spaces.
_PADDING = r"\p{IsWhite_Space}*+"
_BLANK = rf"\A{_PADDING}\z"
_INTEGER = rf"\A{_PADDING}([+-]?[0-9]++){_PADDING}\z"
_ZERO_PADDED = rf"\A{_PADDING}[+-]?0[0-9]"
_LEADING_DIGITS = r"\A[ \t]*+([+-]?[0-9]+)"


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or only whitespace. Never returns null."""
    return isnull(text) | rlike(text, lit(_BLANK))


def strict_number(text: Column | str) -> Column:
    """Parse the whole text as a BIGINT, ignoring surrounding whitespace. Return null if invalid."""
    return nullif(regexp_extract(text, _INTEGER, 1), lit("")).try_cast("bigint")


def extract_digits(text: Column | str) -> Column:
    """Return a valid number's digits, with leading zeros but no sign, or null if invalid."""
    return when(strict_number(text).isNotNull(), regexp_extract(text, "[0-9]+", 0))


def lenient_number(text: Column | str) -> Column:
    """Parse the text's numeric prefix as a BIGINT, as a SQL database would coerce it.

    Return 0 if there are no leading digits, and null for null input or on overflow.
    """
    digits = regexp_extract(text, _LEADING_DIGITS, 1)
    return when(digits == "", lit(0)).otherwise(digits.try_cast("bigint"))


def is_malformed_number(text: Column | str) -> Column:
    """Return true if the text is neither blank nor a valid BIGINT. Never returns null."""
    return ~is_blank(text) & strict_number(text).isNull()


def loses_zeros(text: Column | str) -> Column:
    """Return true for a valid number that would lose leading zeros when cast to an integer."""
    return strict_number(text).isNotNull() & rlike(text, lit(_ZERO_PADDED))
