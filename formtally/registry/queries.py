"""Query entry points for the registry jobs."""

from pyspark.sql import DataFrame, SparkSession

from formtally.catalog import RA
from formtally.defaults import REPORTING_RANGE
from formtally.errors import fail_on_rows
from formtally.functions.amounts import cast_decimals_to_double
from formtally.functions.periods import DateRange
from formtally.operators.forms import (
    count_rows_per_company,
    union_all,
    filter_by_period,
)
from formtally.operators.registry import (
    active_members,
    first_company_per_hash,
    find_key_violations,
    last_entry_per_inn,
    with_inn_number,
)
from formtally.registry import control_digits, deliveries, reconcile, structure
from formtally.registry.upsert import RegistryTable, compare_entries
from formtally.sources.delivery_files import read_delivery_lines
from formtally.sources.tables import Source, Tables
from formtally.storage.workspace import resolve_output_path


def registry_csv_by_name(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    strict: bool = False,
    files: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Parse raw deliveries by column name and report the reason for each rejected line."""
    parsed_df = deliveries.read_by_name(
        _delivered_lines(spark, source, files, multiline)
    )
    return deliveries.store_deliveries(
        parsed_df, resolve_output_path(spark, output, "deliveries"), strict
    )


def registry_csv_by_position(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    strict: bool = False,
    files: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Parse raw deliveries by column position, enforcing the registry table's key constraints."""
    parsed_df = deliveries.read_by_position(
        _delivered_lines(spark, source, files, multiline)
    )
    return deliveries.store_deliveries(
        parsed_df, resolve_output_path(spark, output, "deliveries"), strict
    )


def registry_canonical_hash(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize a delivery's hashes to plain integers if all of them are integers."""
    return deliveries.canonical_delivery_hashes(Tables(spark, source).registry_lines)


def registry_check_keys(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Return key constraint violations, one per registry row and violated constraint."""
    violations = find_key_violations(Tables(spark, source).registry)
    if strict:
        fail_on_rows({"the registry": violations})
    return violations


def registry_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the registry file into the loaded registry table and return the action for each INN."""
    tables = Tables(spark, source)
    table = RegistryTable(
        spark, resolve_output_path(spark, output, "registry"), tables.company_file
    )
    return table.merge(tables.registry)


def registry_change_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Preview which companies would enter or leave the report, or change hash, after a merge."""
    tables = Tables(spark, source)
    changes = compare_entries(tables.company_file, tables.registry)
    return reconcile.change_impact(tables.companies, tables.forms(), changes)


def inn_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compare strict and lenient INN parsing per company to show where reports would differ."""
    return reconcile.compare_conversions(Tables(spark, source).companies)


def active_companies(
    spark: SparkSession, source: Source, period: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Return registered companies that filed in ``period``, as covered by a zero-filled report."""
    tables = Tables(spark, source)
    filers = count_rows_per_company(filter_by_period(tables.forms(), period))
    return active_members(tables.companies, filers, tables.registry).select(
        "hash", "name", "inn", "company_count", "form_rows"
    )


def company_first_per_hash(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate to the first company per hash and count the INNs dropped."""
    tables = Tables(spark, source)
    filers = with_inn_number(tables.companies).join(
        count_rows_per_company(tables.forms()), "company_id"
    )
    return first_company_per_hash(
        filers, last_entry_per_inn(tables.registry.fillna("", "hash"))
    )


def registry_match_status(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile companies with the registry to find shared, unregistered and non-filing INNs."""
    tables = Tables(spark, source)
    return reconcile.match_status(tables.companies, tables.forms(), tables.registry)


def inn_typo_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Return registered INNs that differ by one digit from an unregistered company's INN."""
    tables = Tables(spark, source)
    return reconcile.typo_candidates(tables.companies, tables.registry)


def inn_check_digits(spark: SparkSession, source: Source) -> DataFrame:
    """Return INNs with invalid check digits, with the known INN one digit away, if any."""
    tables = Tables(spark, source)
    key_columns = {"companies": "id", "registry": "row_no", "inn_entries": "entry_id"}
    return control_digits.find_checksum_failures(
        union_all(
            tables.typed(table).selectExpr(
                f"'{table}' AS table_name", f"{key} AS ref_id", "inn"
            )
            for table, key in key_columns.items()
        )
    )


def registry_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each hash to its top-level holding through parent links, flagging cycles."""
    return structure.resolve_top_holdings(Tables(spark, source).registry)


def holding_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up yearly claims, defects and output across all companies under each holding."""
    tables = Tables(spark, source)
    return cast_decimals_to_double(
        structure.consolidate_holdings(
            tables.companies, tables.forms(RA), tables.registry
        )
    )


def identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster registry rows into organisations across hash and INN changes."""
    return structure.cluster_identities(Tables(spark, source).registry)


def _delivered_lines(
    spark: SparkSession, source: Source, files: str | None, multiline: bool
) -> DataFrame:
    if files:
        return read_delivery_lines(spark, files, multiline=multiline)
    return Tables(spark, source).registry_lines
