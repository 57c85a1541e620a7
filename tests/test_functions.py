"""Tests for column expressions against known values and Python reference implementations."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from formtally import CATALOG_A, OZ, RA, Catalog, DateRange, metric
from formtally.functions.amounts import (
    format_min_one_decimal,
    format_trimmed_decimal,
    format_two_decimals,
)
from formtally.functions.csv_text import split_line, unquote
from formtally.functions.text import (
    is_blank,
    lenient_number,
    loses_zeros,
    strict_number,
)

# Synthetic INNs: (text, strict number, lenient number, is blank, loses leading zeros).
INN_PARSING_CASES = [
    ("0274000002", 274000002, 274000002, False, True),
    (" +7\r\n", 7, 7, False, False),
    ("-07", -7, -7, False, True),
    ("0", 0, 0, False, False),
    ("\u00a012\u3000", 12, 0, False, False),
    ("\x1c12", None, 0, False, False),
    ("012/34", None, 12, False, False),
    ("1.23457E+09", None, 1, False, False),
    ("1\n2", None, 1, False, False),
    ("１２", None, 0, False, False),
    ("-9223372036854775808", -(2**63), -(2**63), False, False),
    ("9223372036854775808", None, None, False, False),
    ("0" * 40 + "5", 5, 5, False, True),
    ("\t\u00a0\x85", None, 0, True, False),
    ("", None, 0, True, False),
    (None, None, None, True, False),
]


def evaluate_columns(spark, values, data_type, *columns):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return list(map(tuple, df.select(*columns).collect()))


def reference_parse_csv_line(line):
    """Parse an RFC 4180 line character by character; return its fields, or None if invalid."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"':
            if state == "bare":
                return None
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "quoted" if state == "quoted" else "bare"
    return None if state == "quoted" else fields


def test_number_parsing(spark):
    functions = (col, strict_number, lenient_number, is_blank, loses_zeros)
    texts = [text for text, *_ in INN_PARSING_CASES]
    assert (
        evaluate_columns(spark, texts, "string", *(func("value") for func in functions))
        == INN_PARSING_CASES
    )


def test_csv_parsing_matches_reference_for_short_and_long_lines(spark):
    lines = [
        "".join(line)
        for length in range(7)
        for line in product('\\",\r', repeat=length)
    ]
    lines += ['"' + 'я""' * 100_000 + '"', "a," * 100_000, '"' + "a," * 100_000]
    fields = evaluate_columns(
        spark, lines, "string", transform(split_line(col("value")), unquote)
    )
    assert fields == [(reference_parse_csv_line(line),) for line in lines]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**24), 10**24, places=2), min_size=20, max_size=40))
def test_amounts_are_formatted_without_exponent_or_extra_zeros(spark, samples):
    amounts = [
        amount + 0 for amount in (*samples, *map(Decimal, ["0", "100", "-0.1", "1e7"]))
    ]
    columns = (
        format_trimmed_decimal(),
        format_min_one_decimal(),
        format_two_decimals(),
    )
    for amount, formatted in zip(
        amounts, evaluate_columns(spark, amounts, "decimal(28,2)", *columns)
    ):
        trimmed = f"{amount.normalize():f}"
        min_one_decimal = trimmed if "." in trimmed else f"{trimmed}.0"
        assert formatted == (trimmed, min_one_decimal, f"{amount:.2f}")


@given(st.dates(date(2019, 1, 1), date(2200, 1, 1)))
def test_default_range_ends_on_first_day_of_quarter_end_month(today):
    period = DateRange().with_defaults(today)
    quarter_end_month = next(month for month in (3, 6, 9, 12) if month >= today.month)
    assert period == DateRange(date(2019, 3, 1), date(today.year, quarter_end_month, 1))
    assert len(period.quarters) == 4 * (today.year - 2019) + quarter_end_month // 3


def test_catalog_rejects_invalid_metrics():
    with pytest.raises(ValueError, match="must sum fields of form_oz"):
        metric("Costs", OZ, 14)
    with pytest.raises(ValueError, match="column name"):
        metric("two words", RA, 2)
    with pytest.raises(ValueError, match="twice"):
        Catalog(*CATALOG_A, metric("claims_COUNT", RA, 2))
