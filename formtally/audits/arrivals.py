"""Audits of submission lag and the impact of late-arriving data on published totals."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from formtally.catalog import CATALOG_A, Catalog, Form
from formtally.functions.periods import (
    DateRange,
    calendar_quarter_index,
    year_and_quarter,
)
from formtally.operators.facts import (
    by_quarter,
    explode_metrics,
    packed_sums,
    with_company,
)
from formtally.operators.forms import (
    Forms,
    select_form_metadata,
    filter_labelled,
    filter_by_period,
)
from formtally.operators.running import running_totals
from formtally.operators.skew import join_lookup

LATE_AFTER_DAYS = 90


def compute_arrival_lag_percentiles(
    forms: Forms, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Compute exact percentiles of the lag in days between quarter end and form submission.

    Lags are whole days, so the rows are first counted per lag and only that histogram is sorted.
    """
    quarter_end_sql = "last_day(add_months(trunc(period, 'quarter'), 2))"
    quarter_window = Window.partitionBy("form", "quarter_index")
    return (
        select_form_metadata(forms)
        .filter("period IS NOT NULL AND submitted_at IS NOT NULL")
        .groupBy(
            "form",
            calendar_quarter_index().alias("quarter_index"),
            expr(f"bigint(datediff(date(submitted_at), {quarter_end_sql})) AS lag"),
        )
        .count()
        .withColumns(
            {
                "reached": F.sum("count").over(quarter_window.orderBy("lag")),
                "row_count": F.sum("count").over(quarter_window),
            }
        )
        .groupBy("form", "quarter_index", *year_and_quarter(), "row_count")
        .agg(
            expr("min(lag) FILTER (WHERE 2 * reached >= row_count) AS median_lag"),
            expr("min(lag) FILTER (WHERE 10 * reached >= 9 * row_count) AS p90_lag"),
            expr("max(lag) AS max_lag"),
            expr(f"sum(IF(lag > {late_after_days}, count, 0)) AS late_rows"),
        )
        .drop("quarter_index")
    )


def find_restatements(
    registered: DataFrame,
    forms: Forms,
    end: date,
    run_date: date,
    catalog: Catalog = CATALOG_A,
) -> DataFrame:
    """Find quarterly totals before ``end`` changed by rows submitted on or after ``run_date``."""
    is_late = expr(f"coalesce(submitted_at >= TIMESTAMP_NTZ '{run_date}', false)")

    def by_arrival(form: Form) -> dict[str, Column]:
        return {**by_quarter(form), "late": is_late}

    affected_totals = (
        packed_sums(
            filter_labelled(filter_by_period(forms, DateRange(end=end))),
            catalog,
            by_arrival,
        )
        .groupBy("company_id", "form", "quarter_index")
        .agg(
            expr("any_value(amounts) FILTER (WHERE NOT late) AS seen"),
            expr("any_value(amounts) FILTER (WHERE late) AS added"),
        )
        .filter("added IS NOT NULL")
    )
    return (
        explode_metrics(with_company(affected_totals, registered), catalog)
        .selectExpr(
            "*",
            "coalesce(seen[metric_no], 0) AS old_value",
            "added[metric_no] AS difference",
        )
        .filter("difference != 0")
        .select(
            "company_id",
            *year_and_quarter(),
            "metric",
            "hash",
            "old_value",
            expr("old_value + difference AS new_value"),
            "difference",
            expr("seen IS NULL AS first_filed"),
        )
    )


def build_value_history(companies: DataFrame, df: DataFrame, field: str) -> DataFrame:
    """Build an SCD Type 2 history of a field's running total (``figure``) per company and period.

    Avoids a plain window because the number of submissions per company and period is unbounded.
    """
    keys = ["company_id", "period"]
    deltas = (
        df.dropna(subset=[*keys, "submitted_at", field])
        .groupBy(*keys, col("submitted_at").alias("valid_from"))
        .agg(F.sum(field).alias("change"))
    )
    initial_zeros = (
        deltas.groupBy(*keys)
        .agg(
            expr("min(valid_from) AS valid_from"),
            expr("min_by(change, valid_from) AS change"),
        )
        .filter("change = 0")
    )
    version_starts = join_lookup(
        deltas.filter("change != 0").unionByName(initial_zeros),
        companies.select("company_id"),
        "company_id",
        "left_semi",
        spread_by="valid_from",
    )
    versions = running_totals(
        version_starts,
        keys,
        ["valid_from"],
        totals={"version": lit(1), "figure": "change"},
        following={"valid_to": "valid_from"},
    )
    return versions.select(*keys, "version", "figure", "valid_from", "valid_to")
