"""Quarterly filing coverage, to distinguish true zeros from missing data in zero-filled reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, expr, sort_array

from formtally.catalog import CATALOG_A, Catalog, Form
from formtally.functions.periods import (
    DateRange,
    has_report_quarter,
    report_quarter_index,
    year_and_quarter,
)
from formtally.operators.facts import (
    explode_metrics,
    filter_to_companies,
    quarter_totals,
    unpivot,
)
from formtally.operators.forms import (
    Forms,
    select_form_metadata,
    map_and_union_forms,
    filter_by_period,
)
from formtally.operators.grid import slot_labels, slots_of


def compute_metric_coverage(
    registered: DataFrame, forms: Forms, period: DateRange, catalog: Catalog = CATALOG_A
) -> DataFrame:
    """Count active companies with non-zero, zero, null or missing values per quarter and metric."""
    forms = filter_by_period(forms, period)
    filer_ids = select_form_metadata(forms).select("company_id").distinct()
    active_count = filter_to_companies(filer_ids, registered).agg(count("*")).scalar()
    coverage_counts = (
        unpivot(quarter_totals(registered, forms, catalog), catalog)
        .groupBy("quarter_index", "metric")
        .agg(
            expr("count_if(value != 0) AS nonzero_count"),
            expr("count_if(value = 0) AS zero_count"),
            expr("count_if(value IS NULL) AS null_count"),
        )
        .select(
            *year_and_quarter(), "metric", "nonzero_count", "zero_count", "null_count"
        )
    )
    slots = slots_of(period.quarters)
    grid = (
        registered.sparkSession.range(slots.start, slots.stop)
        .toDF("slot")
        .select(slot_labels())
    )
    return (
        explode_metrics(grid, catalog)
        .select("year", "quarter", "metric")
        .join(coverage_counts, ["year", "quarter", "metric"], "left")
        .fillna(0)
        .withColumn(
            "missing_count",
            active_count - expr("nonzero_count + zero_count + null_count"),
        )
    )


def find_filing_gaps(companies: DataFrame, forms: Forms, quarters: range) -> DataFrame:
    """Find runs of missing quarters after a company's first filing of a form in ``quarters``."""

    def collect_filed_quarters(form: Form, df: DataFrame) -> DataFrame:
        quarter_indexes = sort_array(collect_set(report_quarter_index(form)))
        return (
            df.filter(has_report_quarter(form))
            .groupBy("company_id")
            .agg(quarter_indexes.alias("filed"))
        )

    return (
        filter_to_companies(
            map_and_union_forms(
                filter_by_period(forms, DateRange.of_quarters(quarters)),
                collect_filed_quarters,
            ),
            companies,
        )
        .selectExpr("*", "posexplode(filed) AS (filing_no, last_filed)")
        .selectExpr(
            "*", f"coalesce(get(filed, filing_no + 1), {quarters.stop}) AS resumed"
        )
        .filter("resumed > last_filed + 1")
        .select(
            "form",
            "company_id",
            *year_and_quarter("last_filed + 1"),
            expr("bigint(resumed - last_filed - 1) AS missing_quarters"),
            expr(f"resumed = {quarters.stop} AS still_open"),
        )
    )
