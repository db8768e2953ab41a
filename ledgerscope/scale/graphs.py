"""Iterative graph algorithms for paths of any length.

Every function takes ``scope``, a column that identifies independent graphs, and at least doubles
the distance traversed in each iteration. Iterations are materialized to truncate the lineage and
tolerate executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from ledgerscope.functions.money import coalesce_zero
from ledgerscope.scale.joins import lookup
from ledgerscope.scale.scratch import keeps_only_result, materialize

# Most paths need no more jumps than this, so they resolve in the first iteration.
_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame, scope: str) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in a forest of (node, parent) edges.

    Root nodes have no parent edge and are omitted. The edges must not form a cycle.
    """
    paths = edges.select(
        scope,
        "node",
        col("parent").alias("root"),
        lit(1).alias("depth"),
        lit(False).alias("at_root"),
    )
    unresolved = paths
    resolved = paths.filter("at_root")
    while True:
        next_hops = resolved.unionByName(unresolved).select(
            scope,
            col("node").alias("root"),
            struct("root", "depth", "at_root").alias("onward"),
        )
        for _ in range(_JUMPS_PER_PASS):
            unresolved = lookup(unresolved, next_hops, [scope, "root"]).select(
                scope,
                "node",
                coalesce("onward.root", "root").alias("root"),
                (col("depth") + coalesce_zero("onward.depth")).alias("depth"),
                coalesce("onward.at_root", lit(True)).alias("at_root"),
            )
        extended_paths = materialize(unresolved)
        unresolved = extended_paths.filter(~col("at_root"))
        if unresolved.isEmpty():
            return resolved.unionByName(extended_paths).drop("at_root")
        resolved = resolved.unionByName(extended_paths.filter("at_root"))


@keeps_only_result
def connected_components(edges: DataFrame, scope: str) -> DataFrame:
    """Label each ``node`` with the ``root`` of its connected component, given (node, other) edges.

    The root is the component's smallest node and has no output row. Each iteration links every
    node to its smallest neighbour and contracts the resulting trees, so a component never has to
    be collected into a single partition.
    """
    remaining_edges = _orient_edges(edges, scope)
    contractions = []
    while not contractions or not remaining_edges.isEmpty():
        parent_edges = materialize(
            remaining_edges.groupBy(scope, "node").agg(F.min("other").alias("parent"))
        )
        roots = find_roots(parent_edges, scope).drop("depth")
        contractions.append(roots)
        contracted_edges = _relabel_with_roots(
            _relabel_with_roots(remaining_edges, roots, scope, "node"),
            roots,
            scope,
            "other",
        )
        remaining_edges = _orient_edges(contracted_edges, scope)

    components = contractions.pop()
    for roots in reversed(contractions):
        components = materialize(
            _relabel_with_roots(roots, components, scope, "root").unionByName(
                components
            )
        )
    return components


@keeps_only_result
def ancestor_lists(nodes: DataFrame, scope: str) -> DataFrame:
    """Return the distinct ``ancestors`` of each ``node``, given one (node, parent) row per node.

    A null or unknown parent ends a path. A node on a cycle is among its own ancestors.
    """
    known_nodes = nodes.select(
        scope, col("node").alias("parent"), col("node").alias("farthest")
    )
    paths = materialize(
        lookup(nodes, known_nodes, [scope, "parent"]).select(
            scope,
            "node",
            "farthest",
            array_compact(array("farthest")).alias("ancestors"),
        )
    )
    while not paths.filter(col("farthest").isNotNull()).isEmpty():
        next_hops = paths.select(
            scope,
            col("node").alias("farthest"),
            struct("farthest", "ancestors").alias("next"),
        )
        merged_ancestors = array_union("ancestors", "next.ancestors")
        is_acyclic = size(merged_ancestors) == size("ancestors") + size(
            "next.ancestors"
        )
        paths = materialize(
            lookup(paths, next_hops, [scope, "farthest"]).select(
                scope,
                "node",
                when(is_acyclic, col("next.farthest")).alias("farthest"),
                coalesce(merged_ancestors, "ancestors").alias("ancestors"),
            )
        )
    return paths.drop("farthest")


def _orient_edges(edges: DataFrame, scope: str) -> DataFrame:
    """Orient edges from the larger to the smaller node, dropping self-loops and duplicates."""
    oriented = edges.filter(col("node") != col("other")).select(
        scope,
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    )
    return materialize(oriented.distinct())


def _relabel_with_roots(
    df: DataFrame, roots: DataFrame, scope: str, column: str
) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    labels = roots.select(scope, col("node").alias(column), col("root").alias("label"))
    labelled = lookup(df, labels, [scope, column])
    return labelled.withColumn(column, coalesce("label", column)).drop("label")
