"""Holding hierarchies and entity resolution for registry rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from formtally.catalog import CATALOG_A
from formtally.functions.amounts import sum_or_zero
from formtally.functions.text import is_blank, strict_number
from formtally.operators.facts import by_year, wide_sums
from formtally.operators.forms import Forms
from formtally.operators.graphs import connected_components, resolve_forest
from formtally.operators.registry import last_entry_per_inn, with_inn_number
from formtally.operators.skew import join_lookup
from formtally.storage.workspace import materialize

# Metrics rolled up to each holding.
HOLDING_METRICS = CATALOG_A.pick_as(
    claims="Claims_count", defects="Track_Defects", items="Manufactured_Items_Total"
)


def parent_links(registry: DataFrame) -> DataFrame:
    """Return a ``node, parent`` edge for each non-blank hash, taken from its last row."""
    return (
        registry.filter(~is_blank("hash"))
        .groupBy(col("hash").alias("node"))
        .agg(expr("max_by(parent, row_no) AS parent"))
    )


def resolve_top_holdings(registry: DataFrame) -> DataFrame:
    """Return each hash's root and depth, or flag it if its parent chain contains a cycle."""
    return resolve_forest(parent_links(registry)).nodes.selectExpr(
        "node AS hash", "root AS root_hash", "depth", "root IS NULL AS looped"
    )


def consolidate_holdings(
    companies: DataFrame, forms: Forms, registry: DataFrame
) -> DataFrame:
    """Sum yearly metrics for each non-leaf node over its own and all descendant companies."""
    edges = parent_links(registry)
    inn_to_node = last_entry_per_inn(registry.filter(~is_blank("hash"))).selectExpr(
        "inn", "hash AS node"
    )
    node_totals = (
        wide_sums(forms, HOLDING_METRICS, by_year)
        .join(with_inn_number(companies), "company_id")
        .groupBy("inn", "year")
        .agg(
            expr("count(*) AS company_count"),
            *(sum_or_zero(metric).alias(metric) for metric in HOLDING_METRICS.names),
        )
        .join(inn_to_node, "inn")
    )
    holdings = edges.selectExpr("parent AS node").distinct()
    return (
        resolve_forest(edges)
        .subtree_sums(node_totals, ["year"], ["company_count", *HOLDING_METRICS.names])
        .join(holdings, "node", "left_semi")
        .withColumnRenamed("node", "hash")
    )


def cluster_identities(registry: DataFrame) -> DataFrame:
    """Cluster rows that are transitively connected by a shared hash or numeric INN.

    Each row links only to the first row with its hash and the first with its INN, rather than to
    every match. Most rows link only to themselves, so the remaining graph is small.
    """
    keys_df = registry.select(
        "row_no",
        when(~is_blank("hash"), col("hash")).alias("hash"),
        strict_number("inn").alias("inn"),
    )
    linked_df = keys_df
    for key in ("hash", "inn"):
        first_rows = keys_df.groupBy(key).agg(F.min("row_no").alias(f"{key}_row"))
        linked_df = join_lookup(linked_df, first_rows, key, "left", spread_by="row_no")
    linked_df = materialize(
        linked_df.selectExpr(
            "row_no",
            "hash_row",
            "inn_row",
            "coalesce(hash_row, inn_row, row_no) AS node",
        )
    )
    components = connected_components(
        linked_df.selectExpr("hash_row AS a", "inn_row AS b")
    )
    clustered_df = materialize(
        join_lookup(
            linked_df, components, "node", "left", spread_by="row_no"
        ).selectExpr(
            "row_no", "hash_row", "inn_row", "coalesce(component, node) AS component"
        )
    )
    cluster_stats = clustered_df.groupBy("component").agg(
        expr("min(row_no) AS cluster_id"),
        expr("count(*) AS cluster_rows"),
        expr("count_if(row_no = hash_row) AS hash_count"),
        expr("count_if(row_no = inn_row) AS inn_count"),
    )
    return join_lookup(
        clustered_df, cluster_stats, "component", spread_by="row_no"
    ).select("row_no", "cluster_id", "cluster_rows", "hash_count", "inn_count")
