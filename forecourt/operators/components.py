"""Connected components by randomised contraction.

Each iteration draws a new pseudo-random ranking, merges every node into the lowest-ranked node in
its neighbourhood, and drops the edges within each merged group. The graph shrinks by a constant
fraction per iteration, so even a long chain converges in logarithmically many iterations, and
finished components add no further cost. See Bögeholz, Brand and Todor, "In-database connected
component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup
from forecourt.operators.sizes import coalesce_if_small
from forecourt.sources.scratch import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph, given as two columns of non-null integer ids.

    Returns ``node`` and ``component``, the smallest node id in its component. Nodes with no edge
    to another node are omitted.
    """
    remaining = _simple_graph(edges.toDF("left", "right"))
    merges = []
    while not remaining.isEmpty():
        merges.append(_choose_groups(remaining, seed=len(merges)))
        left_relabeled = _relabel_nodes(
            coalesce_if_small(remaining), "left", merges[-1]
        )
        remaining = _simple_graph(
            _relabel_nodes(left_relabeled, "right", merges[-1], keys_like=remaining)
        )
    if not merges:
        return remaining.toDF("node", "component")

    # Compose the merges in reverse order, smallest first, so that each is joined only once.
    groups = merges.pop()
    while merges:
        groups = materialize(_relabel_nodes(merges.pop(), "group", groups))
    component_ids = groups.groupBy("group").agg(F.min("node").alias("component"))
    return materialize(
        lookup(groups, component_ids, "group").select("node", "component")
    )


def _simple_graph(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate the undirected edges."""
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return materialize(
        edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )


def _choose_groups(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``group`` by two hops to the lowest-ranked neighbour (or itself)."""
    left_rank, right_rank = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("left", "right")
    )
    candidates = coalesce_if_small(edges).select(
        F.explode(F.array("left", "right")).alias("node"),
        F.when(left_rank < right_rank, F.col("left"))
        .otherwise(F.col("right"))
        .alias("group"),
        F.least(left_rank, right_rank).alias("rank"),
    )
    parents = checkpoint(
        candidates.groupBy("node").agg(F.min_by("group", "rank").alias("group"))
    )
    return materialize(_relabel_nodes(parents, "group", parents))


def _relabel_nodes(
    df: DataFrame, column: str, groups: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its group, if it has one."""
    joined = lookup(
        df, groups.toDF(column, "_new"), column, "left", keys_like=keys_like
    )
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")
