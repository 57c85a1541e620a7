"""Aggregate form rows into metrics and reshape the results.

Aggregates have three formats:

* *wide*: one column per metric;
* *packed*: a ``form`` column and an ``amounts`` array with that form's metrics in catalog order;
* *long*: one row per metric, as ``metric`` and ``value``.

Jobs aggregate first, so that partial aggregation handles skew from companies with many rows. They
then join and sort packed rows, and unpivot last, which avoids shuffling up to 26 times as many
rows.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode, trunc

from formtally.catalog import Catalog, Form
from formtally.functions.periods import (
    report_quarter_label,
    report_quarter_index,
    year_of,
)
from formtally.operators.forms import (
    Forms,
    choose_by_form,
    filter_labelled,
    map_and_union_forms,
)
from formtally.operators.skew import fits_broadcast, repartition_if_small

# With at least this many metrics, decimal arithmetic costs more than shuffling a row.
MANY_METRICS_THRESHOLD = 8

# Returns a form's grouping keys other than the company, as column names mapped to expressions.
Grain = Callable[[Form], Mapping[str, Column]]


def by_filing(form: Form) -> dict[str, Column]:
    """Return the ``period`` grouping key: the exact date, or 1 January for the annual form."""
    return {"period": trunc("period", "year") if form.annual else col("period")}


def by_quarter(form: Form) -> dict[str, Column]:
    """Return the ``quarter_index`` grouping key: the report quarter of a labelled row."""
    return {"quarter_index": report_quarter_index(form)}


def by_year(_: Form) -> dict[str, Column]:
    """Return the ``year`` grouping key, derived from the period."""
    return {"year": year_of()}


def sum_metrics(
    df: DataFrame, metrics: Catalog, keys: Mapping[str, Column], *extra_aggs: Column
) -> DataFrame:
    """Sum one form's metrics per company and key, in wide format. All-null inputs sum to null."""
    group_cols = ["company_id", *keys]
    keyed = df.filter("company_id IS NOT NULL").withColumns(dict(keys))
    if len(metrics) >= MANY_METRICS_THRESHOLD:
        keyed = repartition_if_small(keyed, *group_cols)
    sum_exprs = [expr(f"sum({metric.row_sql}) AS {metric.name}") for metric in metrics]
    return keyed.groupBy(*group_cols).agg(*sum_exprs, *extra_aggs)


def pack(wide_df: DataFrame, metrics: Catalog) -> DataFrame:
    """Pack one form's metric columns into the ``amounts`` array."""
    other_cols = [column for column in wide_df.columns if column not in metrics.names]
    return wide_df.selectExpr(*other_cols, f"{metrics.array_sql('{name}')} AS amounts")


def packed_sums(
    forms: Forms, catalog: Catalog, grain: Grain, *extra_aggs: Column
) -> DataFrame:
    """Sum the given forms per company and grain, in packed format."""

    def sum_and_pack(form: Form, df: DataFrame) -> DataFrame:
        return pack(
            sum_metrics(df, catalog.of(form), grain(form), *extra_aggs),
            catalog.of(form),
        )

    return map_and_union_forms(forms, sum_and_pack)


def wide_sums(forms: Forms, catalog: Catalog, grain: Grain) -> DataFrame:
    """Sum each form's labelled rows and full outer join them; unfiled forms have null metrics.

    The sums are already co-partitioned. The widest form is joined last to avoid reshuffling it.
    """
    labelled = filter_labelled({form: forms[form] for form in reversed(catalog.forms)})
    form_sums = [
        sum_metrics(labelled[form], catalog.of(form), grain(form)) for form in labelled
    ]
    join_keys = [
        column for column in form_sums[0].columns if column not in catalog.names
    ]
    return reduce(lambda left, right: left.join(right, join_keys, "full"), form_sums)


def form_filings(form: Form, df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one form's wide *filings*: sums per company and exact date, or year if annual.

    Different dates in one quarter remain separate filings. ``year`` and ``quarter`` may be null.
    """
    sums = sum_metrics(df, catalog.of(form), by_filing(form))
    return sums.withColumns({"year": year_of(), "quarter": report_quarter_label(form)})


def filings(forms: Forms, catalog: Catalog) -> DataFrame:
    """Return all forms' packed filings: ``form, company_id, period, year, quarter, amounts``."""
    return map_and_union_forms(
        forms, lambda form, df: pack(form_filings(form, df, catalog), catalog.of(form))
    )


def field_sums(form: Form, df: DataFrame) -> DataFrame:
    """Sum a form's fields per company and exact date; any catalog can be derived from these."""
    sum_exprs = [F.sum(field).alias(field) for field in form.fields]
    return (
        df.filter("company_id IS NOT NULL")
        .groupBy("company_id", "period")
        .agg(*sum_exprs)
    )


def filings_from_sums(sums: Forms, catalog: Catalog) -> DataFrame:
    """Build ``filings`` from ``field_sums``. Only the annual form needs further aggregation."""

    def pack_filings(form: Form, df: DataFrame) -> DataFrame:
        if form.annual:
            return pack(form_filings(form, df, catalog), catalog.of(form))
        labels = year_of().alias("year"), report_quarter_label(form).alias("quarter")
        amounts = expr(catalog.of(form).array_sql("{row}")).alias("amounts")
        return df.select("company_id", "period", *labels, amounts)

    return map_and_union_forms(sums, pack_filings)


def filter_to_companies(sums: DataFrame, companies: DataFrame) -> DataFrame:
    """Filter sums to the given companies. Each has at most one per date, so there is no hot key."""
    return sums.join(companies.select("company_id"), "company_id", "left_semi")


def with_company(sums: DataFrame, companies: DataFrame) -> DataFrame:
    """Inner join the sums to ``companies`` to add the company columns.

    The sums are never broadcast, because the few tasks that read the companies would then have
    to unpivot all of them.
    """
    strategy = "broadcast" if fits_broadcast(companies) else "merge"
    return sums.join(companies.hint(strategy), "company_id")


def quarter_totals(companies: DataFrame, forms: Forms, catalog: Catalog) -> DataFrame:
    """Sum the given companies' labelled rows into ``company_id, form, quarter_index, amounts``."""
    return filter_to_companies(
        packed_sums(filter_labelled(forms), catalog, by_quarter), companies
    )


def year_totals(companies: DataFrame, forms: Forms, catalog: Catalog) -> DataFrame:
    """Sum the given companies' labelled rows into ``company_id, form, year, amounts``."""
    return filter_to_companies(
        packed_sums(filter_labelled(forms), catalog, by_year), companies
    )


def wide_totals(
    companies: DataFrame, forms: Forms, catalog: Catalog, grain: Grain
) -> DataFrame:
    """Return quarterly or yearly totals for the given companies, with one column per metric."""
    return filter_to_companies(wide_sums(forms, catalog, grain), companies)


def metric_names(catalog: Catalog) -> Column:
    """Return the array of metric names aligned with a packed row's ``amounts``."""
    return choose_by_form(
        {form: catalog.of(form).array_sql("'{name}'") for form in catalog.forms}
    )


def catalog_position(catalog: Catalog) -> Column:
    """Return the zero-based index of a long-format row's metric in the full catalog."""
    offsets = {
        form: catalog.names.index(catalog.of(form).names[0]) for form in catalog.forms
    }
    return choose_by_form(offsets) + col("metric_no")


def explode_metrics(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Explode to one row per ``metric`` of the form; ``metric_no`` indexes the packed array."""
    return df.select(
        "*", posexplode(metric_names(catalog)).alias("metric_no", "metric")
    )


def unpivot(packed_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Unpivot packed rows to long format, preserving row order, catalog order and null values."""
    return explode_metrics(packed_df, catalog).selectExpr(
        "* EXCEPT (amounts)", "amounts[metric_no] AS value"
    )
