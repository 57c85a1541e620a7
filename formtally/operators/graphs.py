"""Resolve trees and connected components of any depth in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates the query plan and limits
recomputation after an executor failure to one iteration.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from formtally.operators.skew import join_lookup
from formtally.storage.workspace import materialize, materialize_with_metric


@dataclass(frozen=True)
class Forest:
    """Nodes resolved to their roots.

    ``nodes`` has ``node, root, depth``; the last two are null in or below a cycle. ``jumps[k]``
    has ``node, above``: the ancestor ``2 ** k`` levels up, for the nodes that have one.
    """

    nodes: DataFrame
    jumps: Sequence[DataFrame]

    def subtree_sums(
        self, df: DataFrame, keys: Sequence[str], amount_cols: Sequence[str]
    ) -> DataFrame:
        """Sum amounts over each rooted node and its descendants, per ``node`` and keys.

        After jump ``k`` a node's sum covers its descendants fewer than ``2 ** (k + 1)`` levels
        down. Listing every node's ancestors instead would be quadratic on a long chain.
        """
        rooted = self.nodes.filter("root IS NOT NULL").select("node")
        sum_exprs = [F.sum(column).alias(column) for column in amount_cols]
        sums = (
            df.groupBy("node", *keys).agg(*sum_exprs).join(rooted, "node", "left_semi")
        )
        for jump in self.jumps:
            sums = (
                sums.join(jump, "node", "left")
                .selectExpr("explode(array(node, above)) AS node", *keys, *amount_cols)
                .filter("node IS NOT NULL")
                .groupBy("node", *keys)
                .agg(*sum_exprs)
            )
        return sums.join(rooted, "node", "left_semi")


def resolve_forest(edges: DataFrame) -> Forest:
    """Resolve ``node, parent`` edges to their roots; a null or unknown parent marks a root.

    Uses pointer jumping. Each node tracks its highest ancestor so far, ``top``, and that ancestor's
    parent, ``above``. Each iteration copies the pointers of ``above``, doubling the distance
    covered. The shallowest unresolved node of a valid tree is resolved in every iteration, so once
    an iteration resolves none, only nodes in or below a cycle remain.
    """
    unresolved_metric = count("above")
    state, unresolved_count = materialize_with_metric(
        edges.selectExpr("node", "node AS top", "parent AS above", "0L AS depth"),
        unresolved_metric,
    )
    jumps = []
    while unresolved_count:
        ancestors = state.selectExpr(
            "node AS above",
            "top AS its_top",
            "above AS its_above",
            "depth AS its_depth",
        )
        next_state = join_lookup(
            state, ancestors, "above", "left", spread_by="node"
        ).selectExpr(
            "node",
            "coalesce(its_top, top) AS top",
            "its_above AS above",
            "depth + coalesce(its_depth + 1, 0) AS depth",
        )
        next_state, remaining = materialize_with_metric(next_state, unresolved_metric)
        if remaining == unresolved_count:
            break
        jumps.append(state.filter("above IS NOT NULL").select("node", "above"))
        state, unresolved_count = next_state, remaining
    nodes = state.selectExpr(
        "node",
        "IF(above IS NULL, top, NULL) AS root",
        "IF(above IS NULL, depth, NULL) AS depth",
    )
    return Forest(nodes, jumps)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the nodes of undirected ``a, b`` edges, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the lowest hash among itself and its neighbours. This shrinks the graph by a constant
    fraction per iteration, regardless of its shape. A component's id is one of its node ids.
    """
    edge_count = count("*")
    edges, remaining = materialize_with_metric(_normalize_edges(edges), edge_count)
    merges = []
    while remaining:
        hash_sql = f"xxhash64(neighbour, {len(merges)})"
        merge = materialize(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
            .groupBy("node")
            .agg(expr(f"min_by(neighbour, {hash_sql}) AS component"))
        )
        merges.append(merge)
        # The origin column keeps merged edges distinct, so a high-degree node can still be salted.
        contracted = _relabel_nodes(
            _relabel_nodes(edges.selectExpr("*", "a AS origin"), "a", merge), "b", merge
        )
        edges, remaining = materialize_with_metric(
            _normalize_edges(contracted), edge_count
        )

    components = edges.selectExpr("a AS node", "b AS component")
    for depth, merge in enumerate(reversed(merges)):
        components = (
            materialize(_relabel_nodes(merge, "component", components))
            if depth
            else merge
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``mapping``, if it has one."""
    lookup = mapping.selectExpr(f"node AS {column}", "component AS _renamed")
    return (
        join_lookup(df, lookup, column, "left", spread_by=df.columns)
        .withColumn(column, coalesce("_renamed", column))
        .drop("_renamed")
    )
