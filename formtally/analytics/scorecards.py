"""Quarterly and yearly quality ratios and breakdowns per company."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import first

from formtally.catalog import CATALOG_A, DEFECT_CAUSES
from formtally.functions.amounts import safe_divide
from formtally.functions.periods import year_and_quarter
from formtally.operators.facts import by_quarter, by_year, wide_totals
from formtally.operators.forms import Forms

# Ratio name -> (numerator, denominator, scale factor).
QUALITY_RATIOS = {
    "first_pass_yield": ("First_Pass_Accepted_Count", "Presented_Product_Count", 1),
    "claim_acceptance": ("Accepted_Claims", "Claims_count", 1),
    "defects_per_thousand": ("Track_Defects", "Manufactured_Items_Total", 1000),
    "reliability_attainment": (
        "Achieved_Reliability_Metrics",
        "Target_Reliability_Metrics",
        1,
    ),
}

COST_METRICS = {
    "quality_cost": "Cost_Calculator",
    "repair_cost": "Post_Sale_Repair_Costs",
    "product_cost": "Cost_Product",
    "accepted_claims": "Accepted_Claims",
}


def compute_quarterly_ratios(companies: DataFrame, forms: Forms) -> DataFrame:
    """Compute the quality ratios per company and quarter, each as a ratio of sums."""
    metrics = CATALOG_A.pick(
        *(name for terms in QUALITY_RATIOS.values() for name in terms[:2])
    )
    ratios = (
        safe_divide(f"{factor} * {numerator}", denominator).alias(name)
        for name, (numerator, denominator, factor) in QUALITY_RATIOS.items()
    )
    totals = wide_totals(companies, forms, metrics, by_quarter)
    return totals.select("company_id", *year_and_quarter(), *ratios)


def compute_yearly_costs(companies: DataFrame, forms: Forms) -> DataFrame:
    """Compute yearly quality costs per company, with ratios to product cost and accepted claims."""
    totals = wide_totals(companies, forms, CATALOG_A.pick_as(**COST_METRICS), by_year)
    return totals.select(
        "company_id",
        "year",
        *COST_METRICS,
        safe_divide("quality_cost", "product_cost").alias("cost_share"),
        safe_divide("repair_cost", "accepted_claims").alias("repair_per_claim"),
    )


def find_top_defect_causes(companies: DataFrame, forms: Forms) -> DataFrame:
    """Return each company's top defect cause per year, along with the previous calendar year's."""
    amounts_sql = DEFECT_CAUSES.array_sql("greatest({name}, 0)")
    names_sql = DEFECT_CAUSES.array_sql("'{name}'")
    prior_year_window = (
        Window.partitionBy("company_id").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        wide_totals(companies, forms, DEFECT_CAUSES, by_year)
        .selectExpr("company_id", "year", f"{amounts_sql} AS amounts")
        .selectExpr(
            "company_id",
            "year",
            " + ".join(f"amounts[{i}]" for i in range(len(DEFECT_CAUSES)))
            + " AS defects",
            f"{names_sql}[array_position(amounts, array_max(amounts)) - 1] AS main_cause",
            "array_max(amounts) AS main_total",
        )
        .filter("defects > 0")
        .withColumns(
            {
                "main_share": safe_divide("main_total", "defects"),
                "previous_cause": first("main_cause").over(prior_year_window),
            }
        )
        .drop("main_total")
    )
