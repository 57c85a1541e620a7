"""Standalone queries for each report step, for tracing the lineage of a reported value."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from formtally.catalog import CATALOG_A, CATALOG_B, OZ, RA, RCP, Catalog, Form
from formtally.defaults import ONE_QUARTER, REPORTING_RANGE, TODAY
from formtally.functions.amounts import (
    cast_decimals_to_double,
    sum_form_fields,
    format_min_one_decimal,
    coalesce_zero,
    format_trimmed_decimal,
    format_two_decimals,
)
from formtally.functions.periods import (
    DateRange,
    calendar_quarter_index,
    calendar_quarter_label,
    report_quarter_label,
    year_and_quarter,
    year_of,
)
from formtally.functions.text import lenient_number, strict_number
from formtally.operators.facts import (
    catalog_position,
    explode_metrics,
    filings,
    form_filings,
    filter_to_companies,
    unpivot,
    with_company,
)
from formtally.operators.forms import (
    select_form_metadata,
    join_by_company,
    map_and_union_forms,
    count_rows_per_company,
    filter_by_period,
)
from formtally.operators.registry import (
    active_members,
    drop_blank_inns,
    last_entry_per_inn,
    registered_companies,
    join_registry_hashes,
    with_inn_number,
)
from formtally.sources.tables import Source, Tables


def filter_period_range(
    spark: SparkSession,
    source: Source,
    start: date | None = ONE_QUARTER.start,
    end: date | None = ONE_QUARTER.end,
) -> DataFrame:
    """Return form rows with ``start <= period < end``, each with the sum of its fields."""
    filtered = map_and_union_forms(
        filter_by_period(Tables(spark, source).forms(), DateRange(start, end)),
        lambda form, df: df.select(
            "company_id",
            "period",
            "submitted_at",
            sum_form_fields(form).alias("field_total"),
        ),
    )
    return cast_decimals_to_double(filtered)


def filter_period_defaults(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return form rows in the default date range of a scheduled export."""
    period = DateRange().with_defaults(today)
    return filter_period_range(spark, source, period.start, period.end)


def report_period_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return the report year, report quarter and row count for each form and date."""

    def label_periods(form: Form, df: DataFrame) -> DataFrame:
        return df.groupBy("period").agg(
            year_of().alias("year"),
            report_quarter_label(form).alias("quarter"),
            expr("count(*) AS row_count"),
        )

    return map_and_union_forms(Tables(spark, source).forms(), label_periods)


def calendar_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Count form rows per company and calendar quarter, regardless of month."""
    return (
        select_form_metadata(Tables(spark, source).forms())
        .groupBy(
            "company_id",
            year_of().alias("year"),
            calendar_quarter_label().alias("quarter"),
        )
        .agg(expr("count(*) AS row_count"))
    )


def quarter_spine(spark: SparkSession, source: Source) -> DataFrame:
    """Generate every calendar quarter from each company's first dated form row to its last."""
    tables = Tables(spark, source)
    quarter_index = calendar_quarter_index()
    bounds = (
        select_form_metadata(tables.forms())
        .groupBy("company_id")
        .agg(F.min(quarter_index).alias("first"), F.max(quarter_index).alias("last"))
    )
    return (
        filter_to_companies(bounds, tables.companies)
        .selectExpr("company_id", "explode(sequence(first, last)) AS quarter_index")
        .select("company_id", *year_and_quarter())
    )


def metric_dimension(
    spark: SparkSession, source: Source, catalog: Catalog = CATALOG_A
) -> DataFrame:
    """Build a dimension table with each metric's catalog position and non-null form row count."""

    def count_non_null(form: Form, df: DataFrame) -> DataFrame:
        counts = (
            f"count(coalesce({', '.join(metric.fields)}))"
            for metric in catalog.of(form)
        )
        return df.selectExpr(f"array({', '.join(counts)}) AS amounts")

    return unpivot(
        map_and_union_forms(
            Tables(spark, source).forms(*catalog.forms), count_non_null
        ),
        catalog,
    ).select(
        (catalog_position(catalog) + 1).cast("bigint").alias("position"),
        "metric",
        "form",
        col("value").alias("filled_rows"),
    )


def join_company_forms(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join form rows to their companies, adding the company name and INN."""
    tables = Tables(spark, source)
    return join_by_company(select_form_metadata(tables.forms()), tables.companies)


def agg_ra(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the defects and claims form into catalog B metrics per company and exact date."""
    tables = Tables(spark, source)
    sums = form_filings(RA, tables.form(RA), CATALOG_B).join(
        tables.companies, "company_id"
    )
    keys = ["company_id", "period", "name", "inn", "year", "quarter"]
    return cast_decimals_to_double(sums.selectExpr(*keys, *CATALOG_B.of(RA).names))


def agg_oz(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate quality and repair costs per registered company and reporting date."""
    tables = Tables(spark, source)
    registered = registered_companies(
        tables.companies, tables.company_file, lenient_number
    )
    sums = with_company(form_filings(OZ, tables.form(OZ), CATALOG_A), registered)
    keys = ["company_id", "period", "hash", "name", "inn", "year", "quarter"]
    return cast_decimals_to_double(sums.selectExpr(*keys, *CATALOG_A.of(OZ).names))


def agg_rcp_annual(
    spark: SparkSession, source: Source, period: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Sum the contracts and restoration form over a range into six annual metrics per company."""
    tables = Tables(spark, source)
    filtered = tables.form(RCP).filter(period.contains())
    sums = form_filings(RCP, filtered, CATALOG_A).join(tables.companies, "company_id")
    keys = ["company_id", "year", "quarter", "name", "inn"]
    return cast_decimals_to_double(sums.selectExpr(*keys, *CATALOG_A.of(RCP).names))


def agg_derived_total(spark: SparkSession, source: Source) -> DataFrame:
    """Return catalog B's defect total, which is never null, with its two component sums."""
    tables = Tables(spark, source)
    metrics = CATALOG_B.pick(
        "track_Usage_Defects", "track_Factory_Defects", "Track_Defects"
    )
    sums = filter_to_companies(
        form_filings(RA, tables.form(RA), metrics), tables.companies
    )
    return cast_decimals_to_double(sums.select("company_id", "period", *metrics.names))


def unpivot_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the defects and claims form's catalog B sums to long format, keeping nulls."""
    facts = _catalog_b_facts(Tables(spark, source), RA)
    return cast_decimals_to_double(
        facts.select("company_id", "period", "metric", "value")
    )


def union_forms(spark: SparkSession, source: Source) -> DataFrame:
    """Union the catalog B facts of all three forms in long format."""
    facts = _catalog_b_facts(Tables(spark, source))
    return cast_decimals_to_double(
        facts.select(
            "form", "company_id", "period", "year", "quarter", "metric", "value"
        )
    )


def fill_zero(spark: SparkSession, source: Source) -> DataFrame:
    """Replace null catalog B values with zero, as zero-filled reports do, and flag those rows."""
    filled = _catalog_b_facts(Tables(spark, source)).select(
        "company_id",
        "period",
        "metric",
        isnull("value").alias("filled"),
        coalesce_zero("value").alias("value"),
    )
    return cast_decimals_to_double(filled)


def format_values(spark: SparkSession, source: Source) -> DataFrame:
    """Format every catalog B value as text for each of the three file formats."""
    return _catalog_b_facts(Tables(spark, source)).select(
        "company_id",
        "period",
        "metric",
        format_min_one_decimal().alias("dense_text"),
        format_trimmed_decimal().alias("keyed_text"),
        format_two_decimals().alias("sparse_text"),
    )


def inn_strict(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every company and registry INN strictly, returning null for invalid text."""
    return _all_inns(Tables(spark, source)).withColumn("inn", strict_number("inn_text"))


def inn_lenient(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every company and registry INN from its leading digits, as the sparse report does."""
    return _all_inns(Tables(spark, source)).withColumn(
        "inn", lenient_number("inn_text")
    )


def registry_drop_blank_inn(spark: SparkSession, source: Source) -> DataFrame:
    """Return the registry rows with a non-blank INN."""
    return drop_blank_inns(Tables(spark, source).registry)


def registry_last_per_inn(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last registry row and the row count for each parsed INN."""
    return last_entry_per_inn(Tables(spark, source).registry)


def join_registry(spark: SparkSession, source: Source) -> DataFrame:
    """Join the catalog A facts of registered companies to every registry hash for their INN."""
    tables = Tables(spark, source)
    sums = with_company(
        filings(tables.forms(), CATALOG_A), with_inn_number(tables.companies)
    )
    joined = join_registry_hashes(
        sums, tables.companies, tables.registry, spread_by="company_id"
    )
    facts = unpivot(joined, CATALOG_A)
    return cast_decimals_to_double(
        facts.select("hash", "inn", "company_id", "period", "metric", "value")
    )


def distinct_companies(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct (hash, name, INN) that has filed, with the source of its first fact."""
    tables = Tables(spark, source)
    members = active_members(
        tables.companies, count_rows_per_company(tables.forms()), tables.registry
    )
    return members.select("hash", "name", "inn", "first_form", "first_company_id")


def _catalog_b_facts(tables: Tables, *forms: Form) -> DataFrame:
    packed_df = filings(tables.forms(*forms), CATALOG_B)
    return unpivot(filter_to_companies(packed_df, tables.companies), CATALOG_B)


def _all_inns(tables: Tables) -> DataFrame:
    company_inns = tables.companies.selectExpr(
        "'companies' AS table_name", "company_id AS ref_id", "inn AS inn_text"
    )
    return company_inns.union(tables.registry.selectExpr("'registry'", "row_no", "inn"))
