"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.operators.lookup import lookup
from tocsin.sources.scratch import Measured, materialise_with_stats


def connected_components(edges: DataFrame) -> Measured:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has long columns ``a`` and ``b``. Root nodes have no output row of their own.

    Each iteration points every node to its smallest neighbour, compresses the paths by pointer
    jumping, and relabels the edges with their roots. Both loops take a logarithmic number of
    iterations, and no step collects all neighbours of a node in one task.
    """
    edges = _normalise_edges(edges)
    roots = Measured(edges.rows.limit(0).toDF("node", "root"), 0, 0)
    while edges.n_rows:
        min_neighbours = edges.rows.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("root")
        )
        parents = _compress_paths(materialise_with_stats(min_neighbours))
        roots = merge_roots(roots, parents)
        edges = _normalise_edges(
            map_to_roots(map_to_roots(edges.rows, parents, "a"), parents, "b")
        )
    return roots


def map_to_roots(df: DataFrame, roots: Measured, column: str) -> DataFrame:
    """Replace each node in ``column`` with its root."""
    if not roots.n_rows:
        return df
    root_lookup = Measured(
        roots.rows.toDF(column, "new_root"), roots.n_rows, roots.n_bytes
    )
    mapped_df = lookup(df, root_lookup, [column]).withColumn(
        column, F.coalesce("new_root", column)
    )
    return mapped_df.select(df.columns)


def merge_roots(previous: Measured, updates: Measured) -> Measured:
    """Combine two node-to-root mappings, where ``updates`` merges some roots of ``previous``."""
    if not previous.n_rows or not updates.n_rows:
        return previous if previous.n_rows else updates
    return materialise_with_stats(
        map_to_roots(previous.rows, updates, "root").union(updates.rows)
    )


def _normalise_edges(edges: DataFrame) -> Measured:
    oriented_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return materialise_with_stats(oriented_edges.distinct())


def _compress_paths(parents: Measured) -> Measured:
    while True:
        parent_nodes = parents.rows.select(F.col("root").alias("node"))
        if lookup(parent_nodes, parents, ["node"], "semi").isEmpty():
            return parents
        parents = materialise_with_stats(map_to_roots(parents.rows, parents, "root"))
