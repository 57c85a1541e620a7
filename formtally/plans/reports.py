"""The three variants of the quality report.

Each aggregates the forms into metrics and filters to companies in the registry. Their results
differ because of how they handle missing values and duplicate keys:

======  =======  ==========  ==============  ===============  =======================
report  catalog  date range  missing values  duplicate facts  duplicate registry INNs
======  =======  ==========  ==============  ===============  =======================
dense   A        yes         zero-filled     keep all         report under every hash
keyed   B        yes         zero-filled     keep last        keep last
sparse  A        no          not filled      keep all         keep first
======  =======  ==========  ==============  ===============  =======================
"""

from abc import ABC, abstractmethod
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, explode, isnull, lit

from formtally.catalog import CATALOG_A, CATALOG_B, Catalog
from formtally.errors import fail_on_rows
from formtally.functions.amounts import (
    format_min_one_decimal,
    coalesce_zero,
    format_trimmed_decimal,
)
from formtally.functions.periods import DateRange, quarters_between
from formtally.functions.rules import explode_matching_rules, first_matching_rule
from formtally.functions.text import lenient_number, strict_number
from formtally.operators.blocks import ordered_blocks, unpivot_blocks, unpivot_numbered
from formtally.operators.cell_order import tasks_by_quarter, unpivot_by_cell
from formtally.operators.facts import (
    filings,
    filings_from_sums,
    filter_to_companies,
    unpivot,
    with_company,
)
from formtally.operators.forms import Forms, filter_by_period
from formtally.operators.grid import (
    each_slot,
    fill_by_hash,
    fill_by_name,
    unpivot_slots,
)
from formtally.operators.registry import (
    canonicalize_hashes,
    has_loadable_hash,
    last_entry_per_inn,
    load_registry,
    malformed_inns,
    registered_companies,
    join_registry_hashes,
    with_hash_arrays,
    with_inn_number,
)
from formtally.operators.skew import fan_out, estimate_partitions
from formtally.sources.report_files import (
    REPORT_COLUMNS,
    escape_free_text,
    with_headings,
    write_quoted_records,
    write_report_csv,
)
from formtally.storage.workspace import materialize

# Default start of the keyed report's quarter range. Earlier rows are still read.
KEYED_FIRST_DAY = date(2022, 1, 1)

MEMBER_COLUMNS = ("hash", "name", "inn")


class Report(ABC):
    """Base class for reports built from a company table, packed filings and a registry."""

    catalog: Catalog

    def __init__(
        self,
        companies: DataFrame,
        forms: Forms,
        registry: DataFrame,
        period: DateRange = DateRange(),
    ):
        self.companies = companies
        self.period = period
        self.forms = filter_by_period(forms, period)
        self.filings = filings(self.forms, self.catalog)
        self.registry = registry

    @abstractmethod
    def rows(self, *, ordered: bool = False) -> DataFrame:
        """Return ``hash, name, inn, year, quarter, metric, value``, in export order if ``ordered``."""

    @abstractmethod
    def refusals(self) -> dict[str, DataFrame]:
        """Return rejected rows by input type, each with the validation ``rule`` it failed."""

    @abstractmethod
    def write(self, path: str, *, parts: int | None = None, **options) -> None:
        """Publish the report using its file format and sort order.

        ``parts`` is the number of write tasks, each covering a contiguous range of rows. It
        defaults to at least the session's shuffle partition count. Additional options are
        ``rows_per_part, single_file, compression, approve``.
        """

    def store_filings(self) -> None:
        """Materialize the aggregated filings so that later queries use a consistent snapshot."""
        self.filings = materialize(self.filings, {"compression": "zstd"})

    def use_sums(self, sums: Forms) -> None:
        """Build the filings from ``field_sums`` shared across reports instead of the raw forms."""
        self.filings = filings_from_sums(
            filter_by_period(sums, self.period), self.catalog
        )

    def check(self) -> None:
        """Raise an error if any input rows fail validation."""
        fail_on_rows(self.refusals())

    def create_view(self, name: str) -> None:
        """Register the sorted report as a temp view with its published column headers."""
        with_headings(self.rows(ordered=True)).createOrReplaceTempView(name)


class FilledReport(Report):
    """Base class for zero-filled reports covering every member, quarter and metric."""

    quarters: range

    @abstractmethod
    def cells(self, *, ordered: bool = False) -> DataFrame:
        """Return the report rows before zero-filling, with nulls for missing or empty values."""

    def rows(self, *, ordered: bool = False) -> DataFrame:
        return self.cells(ordered=ordered).withColumn("value", coalesce_zero("value"))

    def _refused_keys(self, **company_rules: Column) -> dict[str, DataFrame]:
        """Return company and registry rows with invalid INNs, plus ``company_rules`` violations.

        A company is included only if it has filings, whether or not it is in the registry.
        """
        failed_rules = explode_matching_rules(
            bad_inn=strict_number("inn").isNull(), **company_rules
        )
        invalid_companies_df = self.companies.select("*", failed_rules)
        return {
            "companies": invalid_companies_df.join(
                self.filings, "company_id", "left_semi"
            ),
            "registry": malformed_inns(self.registry).withColumn(
                "rule", lit("bad_inn")
            ),
        }


class DenseReport(FilledReport):
    """Zero-filled catalog A report per distinct (hash, company name, INN) with filings in range."""

    catalog = CATALOG_A

    def __init__(
        self,
        companies: DataFrame,
        forms: Forms,
        registry: DataFrame,
        start: date | None = None,
        end: date | None = None,
        today: date | None = None,
    ):
        period = DateRange(start, end).with_defaults(today)
        super().__init__(companies, forms, registry, period)
        self.quarters = period.quarters

    def cells(self, *, ordered: bool = False) -> DataFrame:
        if ordered:
            cells_df = self._ordered_cells()
        else:
            cells_df = unpivot_slots(self._slots(), MEMBER_COLUMNS, self.catalog)
        return cells_df.select(*REPORT_COLUMNS)

    def refusals(self) -> dict[str, DataFrame]:
        return self._refused_keys()

    def write(self, path: str, *, parts: int | None = None, **options) -> None:
        cells_df = self._ordered_cells(parts)
        write_report_csv(
            cells_df, path, coalesce(format_min_one_decimal(), lit("0.0")), **options
        )

    def _ordered_cells(self, num_partitions: int | None = None) -> DataFrame:
        num_partitions = num_partitions or tasks_by_quarter(
            self.filings, self.quarters, self.forms.values()
        )
        return unpivot_by_cell(
            self._slots(), MEMBER_COLUMNS, self.catalog, self.quarters, num_partitions
        )

    def _slots(self) -> DataFrame:
        registry = canonicalize_hashes(self.registry)
        companies = with_hash_arrays(self.companies, registry)
        grids_df = fill_by_name(
            self.filings, companies, self.quarters, self.forms.values()
        )
        missing_hashes_df = grids_df.filter("hashes IS NULL")
        joined_df = join_registry_hashes(
            missing_hashes_df,
            self.companies,
            registry,
            spread_by=["name", "company_id"],
        )
        exploded_df = grids_df.filter("hashes IS NOT NULL").withColumn(
            "hash", explode("hashes")
        )
        slots_df = exploded_df.unionByName(joined_df).selectExpr(
            *MEMBER_COLUMNS, "company_id", "inline_outer(slots)"
        )
        return slots_df.filter("slot IS NOT NULL")


class KeyedReport(FilledReport):
    """Catalog B report with exactly one value per hash, quarter and metric."""

    catalog = CATALOG_B

    def __init__(
        self,
        companies: DataFrame,
        forms: Forms,
        registry: DataFrame,
        start: date | None = None,
        end: date | None = None,
        today: date | None = None,
    ):
        super().__init__(companies, forms, registry, DateRange(start, end))
        self.quarters = quarters_between(
            start or KEYED_FIRST_DAY, end or today or date.today()
        )

    def cells(self, *, ordered: bool = False) -> DataFrame:
        return self._cells(
            estimate_partitions(self.filings, self.forms.values()) if ordered else None
        )

    def refusals(self) -> dict[str, DataFrame]:
        invalid_period_df = self.filings.filter("year IS NULL OR quarter IS NULL")
        failed_rule = first_matching_rule(
            no_period=isnull("period"), otherwise="off_quarter"
        )
        rejected_facts_df = unpivot(
            filter_to_companies(invalid_period_df, self.companies), self.catalog
        ).select(
            "form", "company_id", "period", "metric", "value", failed_rule.alias("rule")
        )
        return {
            **self._refused_keys(null_name=isnull("name")),
            "facts": rejected_facts_df,
        }

    def write(self, path: str, *, parts: int | None = None, **options) -> None:
        cells_df = self._cells(
            parts or estimate_partitions(self.filings, self.forms.values())
        )
        write_report_csv(
            cells_df, path, coalesce(format_trimmed_decimal(), lit("0")), **options
        )

    def _cells(self, num_partitions: int | None) -> DataFrame:
        """Return the cells, range-partitioned and sorted by hash if ``num_partitions`` is set."""
        valid_inputs = filter_complete_keys(self.filings, self.companies)
        deduped_registry_df = last_entry_per_inn(canonicalize_hashes(self.registry))
        members_df = fill_by_hash(
            *valid_inputs, deduped_registry_df, self.quarters, self.forms.values()
        )
        if num_partitions:
            members_df = members_df.repartitionByRange(
                num_partitions, "hash"
            ).sortWithinPartitions("hash")
        else:
            members_df = fan_out(members_df, "hash")
        slots_df = each_slot(members_df, self.quarters)
        return unpivot_slots(slots_df, MEMBER_COLUMNS, self.catalog).select(
            *REPORT_COLUMNS
        )


def filter_complete_keys(
    filings_df: DataFrame, companies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return filings with a year and quarter, and companies with a name and a numeric INN."""
    return (
        filings_df.filter("year IS NOT NULL AND quarter IS NOT NULL"),
        with_inn_number(companies.filter("name IS NOT NULL")),
    )


def filings_with_complete_keys(
    filings_df: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return filings with a year and quarter whose company has a name and a numeric INN."""
    return with_company(*filter_complete_keys(filings_df, companies))


class SparseReport(Report):
    """Full-history catalog A report with one row per filed fact, preserving nulls.

    ``registry`` must already be loaded. Use ``from_registry_file`` for raw registry rows.
    """

    catalog = CATALOG_A

    def __init__(
        self,
        companies: DataFrame,
        forms: Forms,
        registry: DataFrame,
        rejected_df: DataFrame | None = None,
    ):
        super().__init__(companies, forms, registry)
        self._refused_entries = rejected_df

    @classmethod
    def from_registry_file(
        cls, companies: DataFrame, forms: Forms, registry: DataFrame
    ) -> "SparseReport":
        """Build a report from registry rows that pass key validation, tracking rejected rows."""
        valid_df = load_registry(registry)
        failed_rule = first_matching_rule(
            bad_inn=strict_number("inn").isNull(),
            bad_hash=~has_loadable_hash(),
            otherwise="repeated_inn",
        )
        rejected_df = registry.join(valid_df.select("row_no"), "row_no", "left_anti")
        return cls(
            companies, forms, valid_df, rejected_df.withColumn("rule", failed_rule)
        )

    @cached_property
    def members(self) -> DataFrame:
        """The companies whose leniently parsed INN is in the registry."""
        return registered_companies(self.companies, self.registry, lenient_number)

    def registered_filings(self) -> DataFrame:
        """Return the registered companies' packed filings with ``hash``, ``name`` and ``inn``."""
        return with_company(self.filings, self.members)

    def rows(self, *, ordered: bool = False) -> DataFrame:
        if ordered:
            return unpivot_blocks(self._blocks(), self.catalog).select(*REPORT_COLUMNS)
        return unpivot(self.registered_filings(), self.catalog).select(*REPORT_COLUMNS)

    def numbered_rows(self) -> DataFrame:
        """Return the sorted rows with their 1-based rank in a ``position`` column."""
        ranked_df = unpivot_numbered(self.filings, self.members, self.catalog)
        return ranked_df.select(*REPORT_COLUMNS, "position")

    def refusals(self) -> dict[str, DataFrame]:
        return (
            {} if self._refused_entries is None else {"registry": self._refused_entries}
        )

    def write(self, path: str, *, parts: int | None = None, **options) -> None:
        # Escape names once per block rather than once per row.
        blocks_df = escape_free_text(self._blocks(parts))
        write_quoted_records(unpivot_blocks(blocks_df, self.catalog), path, **options)

    def _blocks(self, num_partitions: int | None = None) -> DataFrame:
        num_partitions = num_partitions or estimate_partitions(
            self.filings, self.forms.values()
        )
        return ordered_blocks(self.filings, self.members, self.catalog, num_partitions)
