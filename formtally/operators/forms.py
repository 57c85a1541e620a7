"""Filter and union form rows before aggregation."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from formtally.catalog import FORMS, Form
from formtally.functions.periods import DateRange, has_report_quarter
from formtally.operators.skew import join_lookup

Forms = Mapping[Form, DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_by_period(forms: Forms, period: DateRange) -> Forms:
    """Filter each form to a date range. Setting either bound also drops rows with a null period."""
    in_range = period.contains()
    return {form: df.filter(in_range) for form, df in forms.items()}


def filter_labelled(forms: Forms) -> Forms:
    """Filter each form to the rows that belong to a report quarter."""
    return {form: df.filter(has_report_quarter(form)) for form, df in forms.items()}


def map_and_union_forms(
    forms: Forms, func: Callable[[Form, DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``func`` to each form and union the results, with a leading ``form`` column."""
    return union_all(
        func(form, df).selectExpr(f"'{form.name}' AS form", "*")
        for form, df in forms.items()
    )


def select_form_metadata(forms: Forms) -> DataFrame:
    """Select ``form, company_id, period, submitted_at`` for every row of every form."""
    return map_and_union_forms(
        forms, lambda _, df: df.selectExpr("company_id", "period", "submitted_at")
    )


def count_rows_per_company(forms: Forms) -> DataFrame:
    """Return ``company_id, form_rows, first_form``: each id's row count and minimum form rank."""
    return (
        select_form_metadata(forms)
        .groupBy("company_id")
        .agg(F.expr("count(*) AS form_rows"), F.min(form_rank()).alias("first_form"))
    )


def join_by_company(
    df: DataFrame, company_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join unaggregated form rows to a lookup table with one row per ``company_id``.

    The salt includes the partition id, since nothing else distinguishes exact duplicates. This is
    safe on retry because a retried task reads the same rows.
    """
    salt_cols = ["period", "submitted_at", spark_partition_id()]
    return join_lookup(df, company_lookup, "company_id", how, spread_by=salt_cols)


def find_unknown_ids(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Return ids missing from ``companies``. Once materialized, they usually fit a broadcast."""
    ids = df.select("company_id").distinct()
    return ids.join(companies.select("company_id"), "company_id", "left_anti")


def mark_orphans(df: DataFrame, unknown_ids: DataFrame) -> DataFrame:
    """Add an ``orphan`` flag: true if the company id is null or in ``find_unknown_ids`` output."""
    joined = join_by_company(
        df, unknown_ids.selectExpr("company_id", "true AS orphan"), "left"
    )
    return joined.withColumn(
        "orphan", F.expr("orphan IS NOT NULL OR company_id IS NULL")
    )


def choose_by_form(form_exprs: Mapping[Form, object]) -> Column:
    """Build a CASE expression that selects the SQL expression for each row's ``form``."""
    branches = " ".join(
        f"WHEN '{form.name}' THEN {expr}" for form, expr in form_exprs.items()
    )
    return F.expr(f"CASE form {branches} END")


def form_rank() -> Column:
    """Return the zero-based precedence rank of a row's ``form``."""
    return choose_by_form({form: rank for rank, form in enumerate(FORMS)})
