"""Persisted quarterly totals, updated incrementally from batches of new form rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from formtally.catalog import CATALOG_A, Catalog, Form
from formtally.errors import InputError
from formtally.functions.periods import has_report_quarter, year_and_quarter
from formtally.operators.facts import by_quarter, pack, sum_metrics, unpivot
from formtally.operators.forms import Forms, map_and_union_forms
from formtally.session import run_concurrently
from formtally.storage.keyed_table import QUARTER_PARTITION_EXPR, KeyedTable
from formtally.storage.workspace import materialized


class QuarterTotalsTable:
    """Totals per owner, year and quarter, stored as one wide table per form.

    ``owner`` names the grouping columns from the companies passed with each batch, e.g. the company
    id or an INN shared by several companies. Each table tracks its applied batches, so a batch is
    counted exactly once even if it is redelivered or retried after failing between two forms.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        owner: Sequence[str] = ("company_id",),
        catalog: Catalog = CATALOG_A,
    ):
        self.spark = spark
        self.path = path
        self._owner = list(owner)
        self._keys = [*owner, "year", "quarter"]
        self._catalog = catalog
        self._parts = {
            form: KeyedTable(
                spark, f"{path}/{form.name}", self._keys, QUARTER_PARTITION_EXPR
            )
            for form in catalog.forms
        }

    def merge(self, companies: DataFrame, forms: Forms, batch_id: int) -> None:
        """Merge one batch of all forms into the totals. Batch ids must be increasing."""
        run_concurrently(
            self.spark,
            lambda form: self.merge_form(companies, form, forms[form], batch_id),
            forms,
        )

    def merge_form(
        self, companies: DataFrame, form: Form, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Merge one form's rows into the totals. Quarters absent from the batch are unchanged."""
        table = self._parts[form]
        applied_batch_ids = table.applied_batches()
        if batch_id in applied_batch_ids:
            return
        batch_totals_df = self._batch_totals(companies, form, batch_df)
        if not applied_batch_ids:
            self._store(form, batch_totals_df, batch_id)
            return
        with materialized(batch_totals_df) as new_df:
            joined_df = new_df.alias("new").join(
                table.read(only=new_df).alias("old"), self._keys, "left"
            )
            sum_exprs = (
                f"coalesce(old.{measure} + new.{measure}, old.{measure}, new.{measure}) AS {measure}"
                for measure in self._amounts(form)
            )
            self._store(form, joined_df.selectExpr(*self._keys, *sum_exprs), batch_id)

    def cells(self) -> DataFrame:
        """Return ``value, source_rows, last_batch`` for each owner, year, quarter and metric."""
        form_dfs = {
            form: table.read()
            for form, table in self._parts.items()
            if table.applied_batches()
        }
        if not form_dfs:
            raise InputError(f"no batch has been applied to {self.path}")
        packed_df = map_and_union_forms(
            form_dfs, lambda form, wide_df: pack(wide_df, self._catalog.of(form))
        )
        return unpivot(packed_df, self._catalog).select(
            *self._keys, "metric", "value", "source_rows", "last_batch"
        )

    def _amounts(self, form: Form) -> list[str]:
        return [*self._catalog.of(form).names, "source_rows"]

    def _batch_totals(
        self, companies: DataFrame, form: Form, batch_df: DataFrame
    ) -> DataFrame:
        metrics = self._catalog.of(form)
        count_expr = expr("count(*) AS source_rows")
        company_totals_df = (
            sum_metrics(
                batch_df.filter(has_report_quarter(form)),
                metrics,
                by_quarter(form),
                count_expr,
            )
            .join(companies, "company_id")
            .select(*self._owner, *year_and_quarter(), *self._amounts(form))
        )
        if "company_id" in self._owner:
            return company_totals_df
        sum_exprs = [
            expr(f"sum({measure}) AS {measure}") for measure in self._amounts(form)
        ]
        return company_totals_df.groupBy(*self._keys).agg(*sum_exprs)

    def _store(self, form: Form, totals_df: DataFrame, batch_id: int) -> None:
        # Each addition increases decimal precision, so cast to keep the stored schema stable.
        cast_exprs = (
            f"CAST({m.name} AS DECIMAL(37, 6)) AS {m.name}"
            for m in self._catalog.of(form)
        )
        updates_df = totals_df.selectExpr(
            *self._keys, *cast_exprs, "source_rows", f"{batch_id}L AS last_batch"
        )
        self._parts[form].upsert(updates_df, batch_id)
