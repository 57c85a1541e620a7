"""Extract the source tables to storage so that downstream jobs do not query the database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from formtally.catalog import FORMS, Form
from formtally.functions.amounts import sum_form_fields
from formtally.functions.periods import year_of
from formtally.operators.forms import Forms, map_and_union_forms
from formtally.sources.tables import Source, Tables
from formtally.storage.publish import publish_tables

SOURCE_TABLES = ("companies", *(form.name for form in FORMS))


def extract_tables(spark: SparkSession, source: Source, output_dir: str) -> Tables:
    """Copy the company and form tables unchanged to a directory that can be used as a source.

    Required columns are validated for all four tables before an existing extract is overwritten.
    """
    tables = Tables(spark, source)
    publish_tables(
        {f"{name}.parquet": tables.as_stored(name) for name in SOURCE_TABLES},
        output_dir,
    )
    return Tables(spark, output_dir)


def control_totals(companies: DataFrame, forms: Forms) -> DataFrame:
    """Compute the row count, distinct id count and sum of all fields per table and period year."""

    def aggregate_by_year(form: Form, df: DataFrame) -> DataFrame:
        return df.groupBy(year_of().alias("year")).agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT company_id) AS id_count"),
            F.sum(sum_form_fields(form)).alias("field_total"),
        )

    company_totals_df = companies.selectExpr(
        "'companies' AS table_name",
        "bigint(NULL) AS year",
        "count(*) AS row_count",
        "count(DISTINCT company_id) AS id_count",
        "0 AS field_total",
    )
    form_totals_df = map_and_union_forms(forms, aggregate_by_year).withColumnRenamed(
        "form", "table_name"
    )
    return company_totals_df.filter("row_count > 0").unionByName(form_totals_df)
