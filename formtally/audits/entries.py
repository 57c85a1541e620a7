"""Audits of form entries: missing values, extremes, rule violations and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from formtally.catalog import OZ, RA, RCP, Form
from formtally.functions.periods import year_of
from formtally.functions.rules import explode_matching_rules
from formtally.operators.forms import Forms, map_and_union_forms
from formtally.operators.skew import repartition_if_small

# Each predicate flags a violation: a field exceeds the field that should be its upper bound.
CONSISTENCY_RULES = {
    RA: {
        "accepted_over_claims": "field14 > field13",
        "passed_over_presented": "field7 > field6",
        "achieved_over_target": "field11 > field12",
    },
    OZ: {},
    RCP: {"restored_over_required": "field8 > field7"},
}

# The field used to measure the impact of duplicates: claims, quality cost and product cost.
PRIMARY_FIELD_BY_FORM = {RA: "field13", OZ: "field13", RCP: "field2"}


def profile_fields(forms: Forms) -> DataFrame:
    """Compute counts, min, max and sum for each numbered field, by year of ``period``."""

    def profile_form(form: Form, df: DataFrame) -> DataFrame:
        exploded_fields = expr(
            f"posexplode(array({', '.join(form.fields)})) AS (field_no, entry)"
        )
        names_sql = ", ".join(map(repr, form.fields))
        return (
            repartition_if_small(df, "company_id", "period")
            .withColumn("year", year_of())
            .select("year", exploded_fields)
            .groupBy("field_no", "year")
            .agg(
                expr("count(*) AS row_count"),
                expr("count_if(entry IS NULL) AS null_count"),
                expr("count_if(entry = 0) AS zero_count"),
                expr("count_if(entry < 0) AS negative_count"),
                expr("min(entry) AS min_value"),
                expr("max(entry) AS max_value"),
                expr("sum(entry) AS total"),
            )
            .selectExpr(f"array({names_sql})[field_no] AS field", "* EXCEPT (field_no)")
        )

    return map_and_union_forms(forms, profile_form)


def count_rule_violations(forms: Forms) -> DataFrame:
    """Count the rows that violate each validation rule, per company and period."""

    def count_form_violations(form: Form, df: DataFrame) -> DataFrame:
        rules = {
            **CONSISTENCY_RULES[form],
            "negative_value": "lowest < 0",
            "empty_form": "lowest IS NULL",
        }
        violated_rules = explode_matching_rules(
            **{name: expr(predicate) for name, predicate in rules.items()}
        )
        return (
            df.selectExpr("*", f"least({', '.join(form.fields)}) AS lowest")
            .select("company_id", "period", violated_rules)
            .groupBy("company_id", "period", "rule")
            .agg(expr("count(*) AS row_count"))
        )

    return map_and_union_forms(forms, count_form_violations)


def find_duplicate_submissions(forms: Forms) -> DataFrame:
    """Find exact duplicates and resubmissions per company and period, with the overcounted amount.

    Rows are compared column by column rather than by hash, so the counts are exact.
    """

    def find_form_duplicates(form: Form, df: DataFrame) -> DataFrame:
        return (
            repartition_if_small(df, "company_id", "period")
            .groupBy("company_id", "period", *form.fields)
            .agg(
                expr("count(*) AS copies"),
                expr(
                    "count(DISTINCT submitted_at) + max(int(submitted_at IS NULL)) AS sendings"
                ),
            )
            .groupBy("company_id", "period")
            .agg(
                expr("sum(copies) AS row_count"),
                expr("sum(copies - sendings) AS exact_repeats"),
                expr("sum(sendings - 1) AS resends"),
                expr(
                    f"coalesce(sum((copies - 1) * {PRIMARY_FIELD_BY_FORM[form]}), 0) AS excess"
                ),
            )
            .filter("exact_repeats + resends > 0")
        )

    return map_and_union_forms(forms, find_form_duplicates)
