"""Regression models of costs on output, defects and claims."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from formtally.catalog import OZ, RA, Catalog, metric
from formtally.functions.periods import year_and_quarter
from formtally.models.regression import MAX_LOG, fit_and_predict, log_size
from formtally.operators.facts import by_quarter, wide_sums, wide_totals
from formtally.operators.forms import Forms

MIN_CASES_PER_FIT = 10

# Below these thresholds, a predictor's variance and the fraction of it not explained by the other
# predictor are floating-point error.
_MIN_VARIANCE = 1e-20
_COLLINEARITY_TOLERANCE = 1e-12

_COST_SIGNALS = Catalog(
    metric("product_cost", RA, 3),
    metric("repair_cost", RA, 4),
    metric("defects", RA, 5),
    metric("items", RA, 8),
    metric("claims", RA, 13),
)
_REPORTED_COST = Catalog(metric("reported_cost", OZ, 13))

_REPAIR_METRICS = Catalog(
    metric("claims", RA, 14),
    metric("cost", RA, 3),
    metric("items", RA, 8),
    metric("repairs", OZ, 7),
)


def estimate_quality_costs(
    companies: DataFrame, forms: Forms, held_out_year: int
) -> DataFrame:
    """Impute the cost of quality for each quarter with a defects form but no reported cost.

    A pooled log-linear model predicts the cost from the quarter's output and defects. The
    company's median residual is then added, shrunk towards zero when it has few labelled quarters.
    Every quarter of the held-out year is also estimated, and its costs are excluded from training.
    """
    reported_costs = wide_sums(forms, _REPORTED_COST, by_quarter)
    observations = (
        wide_totals(companies, forms, _COST_SIGNALS, by_quarter)
        .join(reported_costs, ["company_id", "quarter_index"], "left")
        .select("*", *year_and_quarter())
    )
    window = "OVER (PARTITION BY company_id)"
    company_means = {
        name: f"avg({log_size(name)}) {window}" for name in _COST_SIGNALS.names
    }
    features = [
        *company_means.values(),
        *(
            f"coalesce({log_size(name)}, {mean})"
            for name, mean in company_means.items()
        ),
    ]
    label = (
        f"IF(year != {held_out_year} AND reported_cost > 0, ln(reported_cost), NULL)"
    )
    company_effect = (
        f"median(label - linear) {window} * (1 - 1 / (1 + count(label) {window}))"
    )
    return (
        fit_and_predict(observations, features, label)
        .selectExpr("*", f"linear + coalesce({company_effect}, 0) AS log_cost")
        .filter(f"reported_cost IS NULL OR year = {held_out_year}")
        .selectExpr(
            "company_id",
            "year",
            "quarter",
            "reported_cost",
            f"exp(least(greatest(log_cost, -{MAX_LOG}D), {MAX_LOG}D)) AS estimate",
        )
    )


def fit_repair_costs(companies: DataFrame, forms: Forms) -> DataFrame:
    """Fit an OLS regression of log repair costs on log claims and log unit cost for each year.

    With two predictors, ``u`` and ``v``, there is a closed-form solution in terms of covariances.
    These support partial aggregation, so all years are fitted in one pass without shuffling a
    whole year's rows to a single task.
    """
    observations = (
        wide_totals(companies, forms, _REPAIR_METRICS, by_quarter)
        .filter("repairs > 0 AND claims > 0 AND cost > 0 AND items > 0")
        .select("*", *year_and_quarter())
        .selectExpr(
            "year",
            "ln(repairs) AS y",
            "ln(claims) AS u",
            "ln(double(cost) / items) AS v",
        )
    )
    covariance_pairs = ("yy", "uu", "vv", "uv", "uy", "vy")
    moments = observations.groupBy("year").agg(
        expr("count(*) AS cases"),
        expr("min(y) < max(y) AS repairs_vary"),
        *(expr(f"avg({a}) AS mean_{a}") for a in "yuv"),
        *(expr(f"covar_pop({a}, {b}) AS {a}{b}") for a, b in covariance_pairs),
    )
    return (
        moments.selectExpr("*", "uu * vv - uv * uv AS determinant")
        .filter(f"cases >= {MIN_CASES_PER_FIT} AND repairs_vary")
        .filter(f"least(uu, vv) > {_MIN_VARIANCE}")
        .filter(f"determinant > {_COLLINEARITY_TOLERANCE} * uu * vv")
        .selectExpr(
            "*",
            "(uy * vv - vy * uv) / determinant AS claims_weight",
            "(vy * uu - uy * uv) / determinant AS unit_cost_weight",
        )
        .selectExpr(
            "year",
            "cases",
            "mean_y - claims_weight * mean_u - unit_cost_weight * mean_v AS intercept",
            "claims_weight",
            "unit_cost_weight",
            "(claims_weight * uy + unit_cost_weight * vy) / yy AS r_squared",
        )
    )
