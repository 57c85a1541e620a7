"""Validate the check digits of taxpayer numbers (INNs) and suggest corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, length, substring, when

from formtally.functions.text import extract_digits
from formtally.operators.skew import join_lookup
from formtally.storage.workspace import materialize

# INN checksum weights. A check digit that follows n digits uses the last n weights.
WEIGHTS = (3, 7, 2, 4, 10, 3, 5, 9, 4, 6, 8)


def expected_check_digits() -> Column:
    """Compute the check digits of ``digits``: one for length 10, two for 12, otherwise null."""
    digits = [substring("digits", position, 1).cast("int") for position in range(1, 11)]
    eleventh_digit = _compute_check_digit(digits)
    inn10_checksum = _compute_check_digit(digits[:9]).cast("string")
    inn12_checksum = concat(
        eleventh_digit, _compute_check_digit([*digits, eleventh_digit])
    )
    return when(length("digits") == 10, inn10_checksum).when(
        length("digits") == 12, inn12_checksum
    )


def find_checksum_failures(inns_df: DataFrame) -> DataFrame:
    """Find the ``table_name, ref_id, inn`` rows whose INN is numeric but fails its checksum.

    ``digits`` is the INN padded to 10 or 12 digits to restore dropped leading zeros.
    ``candidates`` counts the valid INNs in the input that differ from it by one digit. If there
    is exactly one, it is returned as ``suggested_inn``. Candidates are found by masking each digit
    in turn and grouping by the masked value, so a group holds at most ten INNs.
    """
    padded_sql = (
        "lpad(digits, IF(length(digits) <= 10, 10, greatest(length(digits), 12)), '0')"
    )
    normalized_df = (
        inns_df.select("table_name", "ref_id", extract_digits("inn").alias("digits"))
        .filter("digits IS NOT NULL")
        .withColumn("digits", expr(padded_sql))
    )
    distinct_inns_df = (
        normalized_df.select("digits")
        .distinct()
        .withColumn("expected_control", expected_check_digits())
    )
    is_valid = expr("endswith(digits, expected_control) IS TRUE")
    mask_each_digit_sql = "transform(sequence(1, length(digits)), at -> overlay(digits PLACING '?' FROM at))"
    masks_sql = f"IF(expected_control IS NULL, array(digits), {mask_each_digit_sql})"
    mask_groups_df = (
        distinct_inns_df.select(
            "*", is_valid.alias("passes"), expr(f"explode({masks_sql}) AS mask")
        )
        .groupBy("mask")
        .agg(
            expr(
                "collect_list(IF(passes, NULL, struct(digits, expected_control))) AS failing"
            ),
            expr("count_if(passes) AS candidates"),
            expr("max(IF(passes, digits, NULL)) AS candidate"),
        )
    )
    failures_df = materialize(
        mask_groups_df.selectExpr("inline(failing)", "candidates", "candidate")
        .groupBy("digits", "expected_control")
        .agg(
            expr("sum(candidates) AS candidates"),
            expr("IF(sum(candidates) = 1, max(candidate), NULL) AS suggested_inn"),
        )
    )
    return join_lookup(normalized_df, failures_df, "digits", spread_by="ref_id").select(
        "table_name",
        "ref_id",
        "digits",
        "expected_control",
        "candidates",
        "suggested_inn",
    )


def _compute_check_digit(digits: list[Column]) -> Column:
    return (
        sum(weight * digit for weight, digit in zip(WEIGHTS[-len(digits) :], digits))
        % 11
        % 10
    )
