"""Completeness checks and change detection for consumers of a published export.

A *cell* is identified by the key ``hash, name, inn, year, quarter, metric``. It may have several
records, each with a ``value``. Comparisons are null-safe, and strings must match exactly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, broadcast, col, expr, when, xxhash64

from formtally.catalog import Catalog
from formtally.functions.rules import first_matching_rule
from formtally.operators.skew import fits_broadcast
from formtally.sources.report_files import REPORT_COLUMNS, read_report_csv
from formtally.storage.files import Location
from formtally.storage.publish import publishing
from formtally.storage.workspace import materialize

CELL_KEY_COLUMNS = REPORT_COLUMNS[:-1]
COMPANY_KEY_COLUMNS = CELL_KEY_COLUMNS[:3]

# A multiset of up to this many values is fully determined by its count, sum, min and max.
SMALL_CELL_THRESHOLD = 3


def read_published_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export from its CSV files. Non-numeric values become null."""
    value = col("value").try_cast("decimal(32,6)")
    return read_report_csv(spark, path).withColumn("value", value)


def find_changed_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return cells whose values differ as multisets, with the ``action`` and old and new totals.

    Comparing count, sum, min and max resolves nearly every cell in one shuffle. If these match for
    a cell with more than ``SMALL_CELL_THRESHOLD`` values that are not all equal, record counts are
    compared per value. A cell's records are never collected into a single partition.
    """
    combined = old.selectExpr(*REPORT_COLUMNS, "'old' AS side").union(
        new.selectExpr(*REPORT_COLUMNS, "'new'")
    )
    aggregates = {
        **{f"{side}_records": f"count_if(side = '{side}')" for side in ("old", "new")},
        **{
            f"{side}_value": f"sum(IF(side = '{side}', value, NULL))"
            for side in ("old", "new")
        },
    }
    action = first_matching_rule(
        inserted=expr("old_records = 0"),
        deleted=expr("new_records = 0"),
        otherwise="updated",
    )
    stats_match = " AND ".join(
        f"{agg_fn}(IF(side = 'old', value, NULL)) <=> {agg_fn}(IF(side = 'new', value, NULL))"
        for agg_fn in ("count", "sum", "min", "max")
    )
    needs_exact_check = "count({0}) > {1} AND min({0}) < max({0})".format(
        "IF(side = 'old', value, NULL)", SMALL_CELL_THRESHOLD
    )
    cells = materialize(
        combined.groupBy(*CELL_KEY_COLUMNS)
        .agg(
            *(expr(agg_sql).alias(name) for name, agg_sql in aggregates.items()),
            expr(stats_match).alias("agree"),
            expr(needs_exact_check).alias("varied"),
        )
        .withColumn("differs", expr("old_records != new_records OR NOT agree"))
        .filter("differs OR varied")
    )
    unresolved = cells.filter("NOT differs")
    mismatched = (
        _lookup_cell_records(combined, unresolved)
        .groupBy(*REPORT_COLUMNS)
        .agg(expr("sum(IF(side = 'new', 1, -1)) AS surplus"))
        .filter("surplus != 0")
        .select(*CELL_KEY_COLUMNS)
        .distinct()
    )
    changed = cells.filter("differs").union(
        _join_cells(unresolved, mismatched, "left_semi")
    )
    return changed.select(*CELL_KEY_COLUMNS, action.alias("action"), *aggregates)


class ChangeSet:
    """A stored diff of two exports: the ``find_changed_cells`` result and its new records."""

    def __init__(self, spark: SparkSession, path: str):
        self.cells = spark.read.parquet(f"{path}/cells")
        self.records = spark.read.parquet(f"{path}/records")

    @classmethod
    def publish(cls, old: DataFrame, new: DataFrame, path: str) -> "ChangeSet":
        """Diff two exports and publish both tables in one rename, replacing any existing set."""
        spark = new.sparkSession
        with publishing(Location(spark, path)) as staging_dir:
            find_changed_cells(old, new).write.parquet(f"{staging_dir}/cells")
            cells = spark.read.parquet(f"{staging_dir}/cells")
            _get_new_records(new, cells).write.parquet(f"{staging_dir}/records")
            (staging_dir / "_SUCCESS").write_text("")
        return cls(spark, path)

    def apply_to(self, old: DataFrame) -> DataFrame:
        """Apply the changes to the old export to reconstruct the new one."""
        unchanged = _join_cells(old.select(*REPORT_COLUMNS), self.cells, "left_anti")
        return unchanged.unionByName(self.records)


def compute_completeness(
    export: DataFrame, quarters: range, catalog: Catalog
) -> DataFrame:
    """Measure coverage of the expected quarter-by-metric grid per (hash, name, inn).

    ``stray_records`` counts records outside the grid, and ``null_values`` counts nulls inside it.
    ``repeated_cells`` are allowed and do not affect ``complete``.
    """
    quarter_number = expr(
        "nullif(array_position(array('Q1', 'Q2', 'Q3', 'Q4'), quarter), 0)"
    )
    year_in_range = col("year").between(quarters.start // 4, quarters.stop // 4)
    quarter = when(year_in_range, 4 * col("year") + quarter_number - 1)
    metric_pos = array_position(expr(catalog.array_sql("'{name}'")), col("metric"))
    in_grid = quarter.between(quarters.start, quarters.stop - 1) & (metric_pos > 0)
    return (
        export.groupBy(
            *COMPANY_KEY_COLUMNS,
            when(in_grid, quarter * len(catalog) + metric_pos).alias("cell"),
        )
        .agg(expr("count(*) AS n"), expr("count_if(value IS NULL) AS nulls"))
        .groupBy(*COMPANY_KEY_COLUMNS)
        .agg(
            expr("sum(n) AS records"),
            expr("sum(IF(cell IS NULL, n, 0)) AS stray_records"),
            expr("sum(IF(cell IS NULL, 0, nulls)) AS null_values"),
            expr(f"{len(quarters) * len(catalog)} - count(cell) AS missing_cells"),
            expr("count_if(cell IS NOT NULL AND n > 1) AS repeated_cells"),
        )
        .selectExpr("*", "stray_records + null_values + missing_cells = 0 AS complete")
    )


def _get_new_records(new: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the changed cells' new records. Single-record cells use the total to skip a lookup."""
    new = new.select(*REPORT_COLUMNS)
    single_records = cells.filter("new_records = 1").withColumnRenamed(
        "new_value", "value"
    )
    typed = single_records.select(
        *(col(field.name).cast(field.dataType) for field in new.schema)
    )
    return typed.union(_lookup_cell_records(new, cells.filter("new_records > 1")))


def _lookup_cell_records(records: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the records that belong to the given cells.

    If the key hashes fit in a broadcast, prefilter on them to avoid shuffling unrelated records.
    """
    hashes = materialize(cells.select(xxhash64(*CELL_KEY_COLUMNS).alias("cell_hash")))
    if fits_broadcast(hashes):
        key_hash = xxhash64(
            *(col(name).cast(cells.schema[name].dataType) for name in CELL_KEY_COLUMNS)
        )
        records = records.join(
            broadcast(hashes), key_hash == col("cell_hash"), "left_semi"
        )
    return _join_cells(records, cells, "left_semi")


def _join_cells(records: DataFrame, cells: DataFrame, how: str) -> DataFrame:
    """Join records to cells on the cell key, using null-safe equality.

    When ``cells`` is a stored table, adaptive query execution can split skewed partitions.
    """
    join_condition = expr(
        " AND ".join(
            f"record.{column} <=> cell.{column}" for column in CELL_KEY_COLUMNS
        )
    )
    return records.alias("record").join(cells.alias("cell"), join_condition, how)
