"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.workspace import checkpoint_dataframe, materialize


def with_connected_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each row of ``nodes(node)`` with its connected ``component`` in the graph ``edges(a, b)``.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. The graph
    shrinks by a constant fraction per iteration regardless of its shape, so a long chain takes a logarithmic
    number of iterations. A high-degree node's neighbours are aggregated rather than collected.
    """
    merges = []
    edges = _normalise_edges(edges)
    while not edges.isEmpty():
        merges.append(
            checkpoint_dataframe(_choose_merge_targets(edges, seed=len(merges)))
        )
        edges = _normalise_edges(
            _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])
        )
    # Later iterations are smaller, so resolve labels from the last iteration back to the first.
    resolved = None
    for level in reversed([nodes.selectExpr("node", "node AS component"), *merges]):
        resolved = level if resolved is None else _relabel(level, "component", resolved)
    return resolved


def _normalise_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected.distinct())


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)"
    )
    merge_target = F.min_by("candidate", F.xxhash64(F.lit(seed), "candidate"))
    return candidates.groupBy("node").agg(merge_target.alias("component"))


def _relabel(df: DataFrame, id_col: str, labels: DataFrame) -> DataFrame:
    """Map the ids in ``id_col`` through ``labels(node, component)``, leaving unmatched ids unchanged."""
    lookup = labels.selectExpr(f"node AS {id_col}", "component AS label")
    # Force a sort-merge join: size estimates from the compressed edge files would broadcast every label table.
    joined = df.join(lookup.hint("merge"), id_col, "left")
    return joined.withColumn(id_col, F.coalesce("label", id_col)).drop("label")
