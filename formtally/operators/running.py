"""Running totals over groups that are too large for a single window partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lead, lit, spark_partition_id

from formtally.functions.amounts import coalesce_zero
from formtally.operators.skew import get_shuffle_partitions
from formtally.storage.workspace import materialize


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column | str],
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a cumulative sum per group for each entry in ``totals``, including the current row.

    Rows are range-partitioned in sort order, and each partition is summed independently. Only
    groups that span a partition boundary need carry-over values, so at most two rows per partition
    are exchanged. The partitions are materialized first, because their bounds are sampled and
    would differ between evaluations.

    ``order_by`` must be unique within a group, and ``group_cols`` must not be null. ``following``
    adds lead columns: each holds the next row's value of a column that increases with the order.
    """
    if not group_cols:
        single_group = df.withColumn("_group", lit(0))
        return running_totals(
            single_group, ["_group"], order_by, totals, following
        ).drop("_group")
    following = following or {}
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = {name: f"_carried_{name}" for name in (*totals, *following)}
    carry_df = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(
            *(F.sum(amount).alias(name) for name, amount in totals.items()),
            *(F.min(source_col).alias(name) for name, source_col in following.items()),
        )
        .select(
            *group_cols,
            "_slice",
            *(
                F.sum(name).over(preceding_window).alias(carry_cols[name])
                for name in totals
            ),
            *(
                lead(name).over(group_window).alias(carry_cols[name])
                for name in following
            ),
        )
        .dropna(how="all", subset=list(carry_cols.values()))
    )

    local_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_by)
    cumulative_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    repartitioned = partitioned.repartitionById(get_shuffle_partitions(df), "_slice")
    return repartitioned.join(
        broadcast(carry_df), [*group_cols, "_slice"], "left"
    ).select(
        *df.columns,
        *(
            (
                F.sum(amount).over(cumulative_window) + coalesce_zero(carry_cols[name])
            ).alias(name)
            for name, amount in totals.items()
        ),
        *(
            coalesce(lead(source_col).over(local_window), carry_cols[name]).alias(name)
            for name, source_col in following.items()
        ),
    )
