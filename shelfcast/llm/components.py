"""Connected components: in memory for small graphs within a task, and distributed for graphs of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join, materialize_with_size
from shelfcast.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest id in its component. Roots get no row.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al.,
    2014), which converges in few rounds even for long chains. Neighbourhoods are only processed
    with aggregations and salted joins, so high-degree nodes are safe.
    """
    edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) as node", "least(a, b) as root"
    )
    is_large_star = True
    while True:
        edges = checkpoint(edges.filter("node != root").distinct())
        adjacency_df = edges.selectExpr(
            "inline(array(struct(node as centre, root as other), (root as centre, node as other)))"
        )
        node_stats = materialize_with_size(
            adjacency_df.groupBy("centre").agg(
                F.expr("least(min(other), centre) as smallest"),
                F.expr("min(other) < centre and count(*) > 1 as unsettled"),
            )
        )
        if node_stats.rows.filter("unsettled").isEmpty():
            return edges
        joined_df = lookup_join(
            adjacency_df.filter(
                "other > centre" if is_large_star else "other < centre"
            ),
            node_stats,
            ["centre"],
        )
        edges = joined_df.selectExpr("other as node", "smallest as root")
        if not is_large_star:
            edges = edges.union(node_stats.rows.select("centre", "smallest"))
        is_large_star = not is_large_star


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a copy of union-find `roots` with the `left`-`right` edges added. A root is its component's smallest node."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
