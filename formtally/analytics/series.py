"""Time series analysis of each company's metrics.

A series has one total per calendar quarter regardless of how many rows were filed, so per-company
windows and arrays are bounded by the number of quarters. Windows run over packed totals to process
all metrics at once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, first, regr_intercept, regr_slope, size

from formtally.catalog import CATALOG_A, Catalog
from formtally.functions.amounts import safe_divide, snap_to_zero
from formtally.functions.periods import DateRange, year_and_quarter
from formtally.operators.facts import by_quarter, explode_metrics, unpivot, wide_totals
from formtally.operators.forms import Forms, filter_by_period

QUARTERS_PER_YEAR = 4


def compute_period_changes(
    totals: DataFrame, catalog: Catalog = CATALOG_A
) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year changes for each quarterly total."""
    with_lags = totals.select(
        "*",
        *year_and_quarter(),
        _lag_amounts(1).alias("last_quarter"),
        _lag_amounts(QUARTERS_PER_YEAR).alias("last_year"),
    )
    return _unpivot_non_null(with_lags, catalog).select(
        "company_id",
        "year",
        "quarter",
        "metric",
        "value",
        expr("value - last_quarter[metric_no] AS quarter_change"),
        expr("value - last_year[metric_no] AS year_change"),
        safe_divide("value - last_year[metric_no]", "last_year[metric_no]").alias(
            "year_growth"
        ),
    )


def compute_running_totals(
    totals: DataFrame, catalog: Catalog = CATALOG_A
) -> DataFrame:
    """Compute year-to-date sums and trailing sums over four calendar quarters."""
    lags = range(1, QUARTERS_PER_YEAR)
    with_lags = totals.select(
        "*",
        *year_and_quarter(),
        *(_lag_amounts(lag).alias(f"ago{lag}") for lag in lags),
    )
    lag_terms = {lag: f"coalesce(ago{lag}[metric_no], 0)" for lag in lags}
    ytd_terms = (
        f"IF(pmod(quarter_index, 4) >= {lag}, {lag_terms[lag]}, 0)" for lag in lags
    )
    non_null_flags = (f"int(ago{lag}[metric_no] IS NOT NULL)" for lag in lags)
    return _unpivot_non_null(with_lags, catalog).selectExpr(
        "company_id",
        "year",
        "quarter",
        "metric",
        f"value + {' + '.join(ytd_terms)} AS year_to_date",
        f"value + {' + '.join(lag_terms.values())} AS trailing_total",
        f"1L + {' + '.join(non_null_flags)} AS trailing_quarters",
    )


def detect_outliers(
    totals: DataFrame,
    catalog: Catalog = CATALOG_A,
    min_points: int = 8,
    mad_threshold: int = 10,
) -> DataFrame:
    """Find totals more than ``mad_threshold`` median absolute deviations from the series median."""
    histories = totals.groupBy("company_id", "form").agg(
        expr("collect_list(struct(quarter_index, amounts)) AS history")
    )
    points_sql = "transform(history, h -> struct(h.quarter_index, h.amounts[metric_no] AS value))"
    is_eligible = f"size(points) >= {min_points} AND spread > 0"
    return (
        explode_metrics(histories.filter(size("history") >= min_points), catalog)
        .selectExpr(
            "company_id",
            "metric",
            f"filter({points_sql}, p -> p.value IS NOT NULL) AS points",
        )
        .selectExpr("*", "sort_array(points.value) AS ranked")
        .withColumn("median_value", _median("ranked"))
        .selectExpr(
            "*",
            "sort_array(transform(ranked, v -> abs(v - median_value))) AS deviations",
        )
        .withColumn("spread", _median("deviations"))
        .selectExpr(
            "*", f"IF({is_eligible}, {mad_threshold} * spread, NULL) AS tolerance"
        )
        .selectExpr(
            "*", "inline(filter(points, p -> abs(p.value - median_value) > tolerance))"
        )
        .select(
            "company_id",
            *year_and_quarter(),
            "metric",
            "value",
            "median_value",
            "spread",
        )
    )


def fit_defect_trends(
    companies: DataFrame, forms: Forms, quarters: range, min_points: int = 6
) -> DataFrame:
    """Fit a least-squares line to each company's defects per thousand items.

    ``slope`` is the change per quarter and ``fitted_rate`` is the fitted value in the last quarter.
    """
    metrics = CATALOG_A.pick_as(
        defects="Track_Defects", items="Manufactured_Items_Total"
    )
    rate = safe_divide("1000 * defects", "items")
    quarter_offset = col("quarter_index") - (quarters.stop - 1)
    return (
        wide_totals(
            companies,
            filter_by_period(forms, DateRange.of_quarters(quarters)),
            metrics,
            by_quarter,
        )
        .filter("defects >= 0 AND items > 0")
        .groupBy("company_id")
        .agg(
            expr("count(*) AS points"),
            snap_to_zero(regr_slope(rate, quarter_offset)).alias("slope"),
            snap_to_zero(regr_intercept(rate, quarter_offset)).alias("fitted_rate"),
        )
        .filter(col("points") >= min_points)
    )


def _lag_amounts(lag: int) -> Column:
    """Return the amounts from exactly ``lag`` calendar quarters earlier, or null if not filed."""
    window = Window.partitionBy("company_id", "form").orderBy("quarter_index")
    return first("amounts").over(window.rangeBetween(-lag, -lag))


def _unpivot_non_null(packed_totals: DataFrame, catalog: Catalog) -> DataFrame:
    return unpivot(packed_totals, catalog).filter("value IS NOT NULL")


def _median(sorted_col: str) -> Column:
    """Return the exact median of a sorted array of decimals."""
    middle_sum_sql = f"get({sorted_col}, (size({sorted_col}) - 1) DIV 2) + get({sorted_col}, size({sorted_col}) DIV 2)"
    return expr(f"({middle_sum_sql}) * 0.5")
