"""Comparisons that show the impact of switching report profiles or metric catalogs."""

from collections.abc import Mapping
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from formtally.catalog import CATALOG_A, CATALOG_B, Catalog, Form
from formtally.functions.amounts import sum_or_zero
from formtally.functions.periods import DateRange, has_report_quarter
from formtally.operators.facts import by_year, field_sums, wide_totals
from formtally.operators.forms import Forms, union_all
from formtally.plans.reports import (
    KEYED_FIRST_DAY,
    DenseReport,
    KeyedReport,
    SparseReport,
)
from formtally.session import run_concurrently
from formtally.storage.workspace import materialize


def reconcile_profiles(
    companies: DataFrame, forms: Forms, registry: DataFrame, today: date
) -> DataFrame:
    """Build all three reports without date bounds and reconcile the years they have in common."""
    years = range(KEYED_FIRST_DAY.year, today.year + 1)
    dense = DenseReport(companies, forms, registry, today=today)
    keyed = KeyedReport(companies, forms, registry, today=today)
    sparse = SparseReport.from_registry_file(companies, forms, registry)
    dense.quarters = keyed.quarters

    def materialize_sums(form: Form) -> DataFrame:
        return materialize(sum_fields_for_years(form, forms[form], years, dense.period))

    sums = dict(
        zip(forms, run_concurrently(companies.sparkSession, materialize_sums, forms))
    )
    for report in (dense, keyed, sparse):
        report.use_sums(sums)
    reports = {"dense": dense.cells(), "keyed": keyed.cells(), "sparse": sparse.rows()}
    return reconcile_reports(reports, years)


def sum_fields_for_years(
    form: Form, df: DataFrame, years: range, dense_range: DateRange
) -> DataFrame:
    """Compute ``field_sums`` for ``years`` and reduce all other years to placeholder rows.

    Placeholders preserve which companies a report includes. Each company keeps one date, without
    amounts, per combination of inclusion criteria: being in the dense report's range and having
    a report quarter label.
    """
    in_years = DateRange.of_quarters(range(4 * years.start, 4 * years.stop)).contains()
    placeholders = (
        df.filter(~in_years)
        .groupBy("company_id", dense_range.contains(), has_report_quarter(form))
        .agg(expr("min(period) AS period"))
        .select("company_id", "period")
    )
    return union_all([field_sums(form, df.filter(in_years)), placeholders])


def reconcile_reports(reports: Mapping[str, DataFrame], years: range) -> DataFrame:
    """Return each report's row count and total per quarter and metric, and whether totals match."""
    keys = ["year", "quarter", "metric"]
    summaries = (
        df.filter(col("year").between(years.start, years.stop - 1))
        .groupBy(*keys)
        .agg(expr(f"count(*) AS {name}_rows"), expr(f"sum(value) AS {name}_total"))
        for name, df in reports.items()
    )
    total_cols = [f"{name}_total" for name in reports]
    measure_cols = [*(f"{name}_rows" for name in reports), *total_cols]
    totals_match = " AND ".join(
        f"{left} = {right}" for left, right in pairwise(total_cols)
    )
    return (
        union_all(summaries)
        .groupBy(*keys)
        .agg(*(sum_or_zero(column).alias(column) for column in measure_cols))
        .selectExpr("*", f"{totals_match} AS agrees")
    )


def compare_catalogs(
    companies: DataFrame,
    forms: Forms,
    catalog_a: Catalog = CATALOG_A,
    catalog_b: Catalog = CATALOG_B,
) -> DataFrame:
    """Return yearly company totals that differ between two catalogs' definitions of a metric."""
    redefined_names = [
        m.name
        for m in catalog_a
        if m.name in catalog_b.names and m not in catalog_b.metrics
    ]
    if not redefined_names:
        raise ValueError("the two catalogs define their shared metrics alike")
    combined_catalog = Catalog(
        *catalog_a.pick_as(**{f"a_{name}": name for name in redefined_names}),
        *catalog_b.pick_as(**{f"b_{name}": name for name in redefined_names}),
    )
    pairs_sql = ", ".join(
        f"struct('{name}' AS metric, coalesce(a_{name}, 0) AS value_a, "
        f"coalesce(b_{name}, 0) AS value_b)"
        for name in redefined_names
    )
    return (
        wide_totals(companies, forms, combined_catalog, by_year)
        .selectExpr("company_id", "year", f"inline(array({pairs_sql}))")
        .filter("value_a != value_b")
        .selectExpr("*", "value_b - value_a AS difference")
    )
