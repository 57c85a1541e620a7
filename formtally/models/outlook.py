"""Forecast each company's claims and its risk of suspending production.

Both models are pooled across all companies. To prevent data leakage, features use only past data
and the target period is never used as a label, so its filings cannot affect a prediction.
"""

from datetime import date

from pyspark.sql import DataFrame

from formtally.catalog import CATALOG_A
from formtally.functions.periods import DateRange, quarter_index_of, quarter_start
from formtally.models.regression import MAX_LOG, fit_and_predict, log_size
from formtally.operators.facts import by_quarter, by_year, wide_totals
from formtally.operators.forms import Forms, filter_by_period

_CLAIM_SIGNALS = CATALOG_A.pick_as(
    claims="Claims_count", defects="Track_Defects", under_warranty="Warranty_Product"
)

_RISK_SIGNALS = CATALOG_A.pick_as(
    suspensions="Suspension_Tracker",
    defects="Track_Defects",
    items="Manufactured_Items_Total",
    claims="Claims_count",
    under_warranty="Warranty_Product",
    deviations="Deviation_Approvals_Count",
    presented="Presented_Product_Count",
    passed="First_Pass_Accepted_Count",
)


def forecast_claims(companies: DataFrame, forms: Forms, today: date) -> DataFrame:
    """Forecast this quarter's claims for each company that reported claims last quarter.

    A single quarter is noisy, so the model combines it with one-year and three-year rolling means
    of claims, defects and items under warranty, and adjusts for seasonality.
    """
    target_quarter = quarter_index_of(today)
    metrics = _CLAIM_SIGNALS.names
    forms_to_date = filter_by_period(
        forms, DateRange(end=quarter_start(target_quarter + 1))
    )
    observations = wide_totals(
        companies, forms_to_date, _CLAIM_SIGNALS, by_quarter
    ).selectExpr(
        "*",
        f"first(claims) {_next('quarter_index')} AS next_claims",
        *(f"{_level(name, quarters=4)} AS recent_{name}" for name in metrics),
        *(f"{_level(name, quarters=12)} AS usual_{name}" for name in metrics),
    )
    seasonal_dummies = [
        f"int(pmod(quarter_index, 4) = {season})" for season in range(3)
    ]
    features = [
        *(
            f"coalesce({log_size(name)}, recent_{name}, usual_{name})"
            for name in metrics
        ),
        *(f"coalesce(recent_{name}, usual_{name})" for name in metrics),
        *(f"usual_{name}" for name in metrics),
        *seasonal_dummies,
        *(f"{dummy} * usual_claims" for dummy in seasonal_dummies),
    ]
    label = f"IF(quarter_index + 1 < {target_quarter}, {log_size('next_claims')}, NULL)"
    return (
        fit_and_predict(observations, features, label)
        .filter(f"quarter_index + 1 = {target_quarter} AND claims IS NOT NULL")
        .selectExpr(
            "company_id",
            "claims AS previous_claims",
            "next_claims AS actual_claims",
            f"expm1(least(greatest(linear, 0D), {MAX_LOG}D)) AS forecast",
        )
    )


def score_suspension_risk(companies: DataFrame, forms: Forms, year: int) -> DataFrame:
    """Predict the suspension probability in ``year`` for each company that filed the year before.

    A logistic regression is trained on all earlier pairs of consecutive years, using size, defect
    and rejection rates, approved deviations and past suspensions to predict the following year.
    """
    forms_to_date = filter_by_period(forms, DateRange(end=date(year + 1, 1, 1)))
    observations = wide_totals(
        companies, forms_to_date, _RISK_SIGNALS, by_year
    ).selectExpr("*", f"first(suspensions > 0) {_next('year')} AS suspended")
    running_window = "OVER (PARTITION BY company_id ORDER BY year)"
    features = [
        *map(log_size, _RISK_SIGNALS.names),
        log_size("presented - passed"),
        "deviations IS NULL",
        "suspensions > 0",
        f"avg(int(suspensions > 0)) {running_window}",
        f"avg({log_size('suspensions')}) {running_window}",
        f"avg({log_size('defects')} - {log_size('items')}) {running_window}",
    ]
    return (
        fit_and_predict(
            observations,
            features,
            f"IF(year + 1 < {year}, suspended, NULL)",
            "binomial",
        )
        .filter(f"year + 1 = {year}")
        .selectExpr("company_id", "suspended", "1 / (1 + exp(-linear)) AS risk")
    )


def _next(period_col: str) -> str:
    """Build an OVER clause for the company's next period. The frame is empty if that is missing."""
    frame = "RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING"
    return f"OVER (PARTITION BY company_id ORDER BY {period_col} {frame})"


def _level(metric_col: str, quarters: int) -> str:
    """Build SQL for a company's rolling mean of a log-scaled metric over calendar ``quarters``."""
    window = (
        f"PARTITION BY company_id ORDER BY quarter_index RANGE {quarters - 1} PRECEDING"
    )
    return f"avg({log_size(metric_col)}) OVER ({window})"
