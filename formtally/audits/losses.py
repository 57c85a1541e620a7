"""Audits of form rows and amounts that are excluded from reports, with the reasons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, count, expr, get, isnull, lit

from formtally.catalog import CATALOG_A, CATALOG_B, Catalog, Form
from formtally.functions.amounts import coalesce_zero, sum_or_zero
from formtally.functions.periods import (
    DateRange,
    calendar_quarter_index,
    is_off_quarter,
    year_and_quarter,
)
from formtally.functions.rules import explode_matching_rules, first_matching_rule
from formtally.functions.text import strict_number
from formtally.operators.facts import (
    filings,
    filter_to_companies,
    pack,
    sum_metrics,
    unpivot,
)
from formtally.operators.forms import (
    Forms,
    select_form_metadata,
    mark_orphans,
    map_and_union_forms,
    count_rows_per_company,
    find_unknown_ids,
)
from formtally.operators.grid import last_filed
from formtally.operators.registry import malformed_inns, with_inn_number
from formtally.operators.skew import join_lookup, repartition_if_large
from formtally.plans.reports import filings_with_complete_keys
from formtally.storage.publish import publish_tables
from formtally.storage.workspace import materialize


def build_row_funnel(
    companies: DataFrame, forms: Forms, registry: DataFrame, period: DateRange
) -> DataFrame:
    """Count form rows by dense report outcome: reported, or the first exclusion reason."""

    def count_by_date_status(form: Form, df: DataFrame) -> DataFrame:
        date_status = first_matching_rule(
            no_period=isnull("period"),
            out_of_range=~period.contains(),
            unlabelled=is_off_quarter(form),
            otherwise="labelled",
        )
        return df.groupBy("company_id", date_status.alias("dating")).count()

    company_inns = companies.select("company_id", strict_number("inn").alias("inn"))
    registry_inns = (
        with_inn_number(registry).selectExpr("inn", "true AS registered").distinct()
    )
    company_status = join_lookup(
        company_inns, registry_inns, "inn", "left", spread_by="company_id"
    )
    outcome = first_matching_rule(
        no_period=expr("dating = 'no_period'"),
        out_of_range=expr("dating = 'out_of_range'"),
        unknown_company=isnull("known"),
        bad_inn=isnull("inn"),
        unregistered=isnull("registered"),
        unlabelled=expr("dating = 'unlabelled'"),
        otherwise="reported",
    )
    return (
        map_and_union_forms(forms, count_by_date_status)
        .join(company_status.withColumn("known", lit(True)), "company_id", "left")
        .groupBy("form", outcome.alias("outcome"))
        .agg(
            expr("sum(count) AS row_count"),
            expr("count(DISTINCT company_id) AS id_count"),
        )
        .selectExpr("*", "row_count / sum(row_count) OVER (PARTITION BY form) AS share")
    )


def find_strict_export_blockers(
    companies: DataFrame, forms: Forms, registry: DataFrame
) -> DataFrame:
    """Return all violations that would fail a strict keyed export.

    The output columns are ``table_name, ref_id, rule, row_count``.
    """

    def count_invalid_periods(form: Form, df: DataFrame) -> DataFrame:
        rule = first_matching_rule(no_period=isnull("period"), otherwise="off_quarter")
        invalid_rows = df.filter(isnull("period") | is_off_quarter(form))
        return invalid_rows.groupBy("company_id", rule.alias("rule")).count()

    rules = explode_matching_rules(
        bad_inn=strict_number("inn").isNull(), null_name=isnull("name")
    )
    company_violations = companies.select("company_id", rules).join(
        count_rows_per_company(forms), "company_id"
    )
    form_violations = filter_to_companies(
        map_and_union_forms(forms, count_invalid_periods), companies
    )
    return (
        company_violations.selectExpr("'companies'", "company_id", "rule", "form_rows")
        .union(form_violations.select("form", "company_id", "rule", "count"))
        .union(
            malformed_inns(registry).selectExpr(
                "'registry'", "row_no", "'bad_inn'", "1L"
            )
        )
        .toDF("table_name", "ref_id", "rule", "row_count")
    )


def quarantine_orphans(companies: DataFrame, forms: Forms, output_dir: str) -> Forms:
    """Write each form's rows with a null or unknown company id, unchanged, and return them."""
    unknown_ids = materialize(find_unknown_ids(select_form_metadata(forms), companies))
    orphans = {
        form.name: mark_orphans(df, unknown_ids).filter("orphan").drop("orphan")
        for form, df in forms.items()
    }
    published = publish_tables(orphans, output_dir)
    return {form: published[form.name] for form in forms}


def summarize_orphans(orphans: Forms) -> DataFrame:
    """Return per-form row counts and the date range for each orphaned id, including null."""
    counts = [
        expr(
            f"count_if(form = '{form.name}') AS {form.name.removeprefix('form_')}_rows"
        )
        for form in orphans
    ]
    return (
        select_form_metadata(orphans)
        .groupBy("company_id")
        .agg(
            *counts,
            expr("min(period) AS first_period"),
            expr("max(period) AS last_period"),
            expr("max(submitted_at) AS last_submitted_at"),
        )
    )


def compute_off_quarter_amounts(
    companies: DataFrame, forms: Forms, catalog: Catalog = CATALOG_A
) -> DataFrame:
    """Sum retained amounts and excluded off-quarter amounts per calendar quarter and metric."""

    def aggregate_form(form: Form, df: DataFrame) -> DataFrame:
        metrics = catalog.of(form)
        keys = {"quarter_index": calendar_quarter_index(), "lost": is_off_quarter(form)}
        nonzero = expr(metrics.array_sql("bool_or({row} != 0)")).alias("nonzero")
        return pack(
            sum_metrics(df.filter("period IS NOT NULL"), metrics, keys, nonzero),
            metrics,
        )

    return (
        unpivot(
            filter_to_companies(map_and_union_forms(forms, aggregate_form), companies),
            catalog,
        )
        .groupBy("quarter_index", "metric")
        .agg(
            expr("coalesce(sum(value) FILTER (WHERE NOT lost), 0) AS kept_total"),
            expr("coalesce(sum(value) FILTER (WHERE lost), 0) AS lost_total"),
            expr("count_if(lost AND nonzero[metric_no]) AS companies_affected"),
            expr("bool_or(lost) AS has_losses"),
        )
        .filter("has_losses")
        .select(
            *year_and_quarter(),
            "metric",
            "kept_total",
            "lost_total",
            "companies_affected",
        )
    )


def find_cell_conflicts(
    companies: DataFrame, forms: Forms, catalog: Catalog = CATALOG_B
) -> DataFrame:
    """Return keyed report cells with multiple facts, with the retained value and discarded total.

    A filing can only conflict if its company shares an INN or filed more than once in the quarter.
    Only those filings are aggregated, still packed, and only conflicting groups are unpivoted.
    """
    with_inn = companies.withColumn("number", strict_number("inn"))
    shared_inns = (
        with_inn.groupBy("number")
        .agg(expr("count(*) AS sharers"))
        .filter("sharers > 1")
    )
    flagged = materialize(
        join_lookup(with_inn, shared_inns, "number", "left", spread_by="company_id")
    )
    window = Window.partitionBy("company_id", "year", "quarter", "form")
    packed = repartition_if_large(filings(forms, catalog), forms.values(), "company_id")
    max_metrics = max(len(catalog.of(form)) for form in catalog.forms)
    totals = array(
        *(sum_or_zero(get("amounts", index)) for index in range(max_metrics))
    )
    conflicts = (
        filings_with_complete_keys(
            packed.withColumn("dates", count("*").over(window)), flagged
        )
        .filter("sharers > 1 OR dates > 1")
        .groupBy("inn", "year", "quarter", "form")
        .agg(
            expr("count(*) AS fact_count"),
            expr("max(company_id) AS winner_company_id"),
            last_filed("amounts").alias("amounts"),
            totals.alias("totals"),
        )
        .filter("fact_count > 1")
    )
    discarded = (expr("totals[metric_no]") - coalesce_zero("value")).alias(
        "discarded_total"
    )
    return unpivot(conflicts, catalog).select(
        "inn",
        "year",
        "quarter",
        "metric",
        "fact_count",
        "winner_company_id",
        "value",
        discarded,
    )
