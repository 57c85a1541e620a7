"""Long- and wide-format fact tables for uses other than the report exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from formtally.catalog import CATALOG_A, Catalog
from formtally.functions.periods import year_and_quarter
from formtally.operators.facts import (
    by_quarter,
    filings,
    filter_to_companies,
    unpivot,
    wide_sums,
    with_company,
)
from formtally.operators.forms import Forms


def long_facts(
    companies: DataFrame, forms: Forms, catalog: Catalog = CATALOG_A
) -> DataFrame:
    """Return one row per company, filing and metric over the full history, including null sums."""
    return unpivot(
        filter_to_companies(filings(forms, catalog), companies), catalog
    ).select("company_id", "period", "metric", "form", "year", "quarter", "value")


def wide_report(
    registered_df: DataFrame, forms: Forms, catalog: Catalog = CATALOG_A
) -> DataFrame:
    """Return one row per hash and filed quarter, with each metric column summed over companies."""
    totals_df = with_company(wide_sums(forms, catalog, by_quarter), registered_df)
    sum_exprs = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in catalog.names]
    return totals_df.groupBy("hash", *year_and_quarter()).agg(
        expr("count(*) AS company_count"), *sum_exprs
    )
