"""Connected components via hooking and pointer jumping, materializing each step to a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from riskflow.workspace import broadcast_if_small, stage

_HOPS_PER_PASS = 4


def merge_components(components_df: DataFrame | None, edges_df: DataFrame) -> DataFrame:
    """Merge components connected by edges between their roots ``a`` and ``b``.

    ``components_df`` maps each ``node`` to its ``component``, the smallest reachable node. Roots
    have no row of their own. Pass None if no edges have been merged yet.

    Each iteration hooks every root to its minimum neighbor, if smaller, so the number of roots
    with edges at least halves every two iterations. High-degree nodes are only partially
    aggregated or looked up; their neighbors are never collected in one place.
    """
    edges_df = stage(edges_df.select("a", "b"))
    if components_df is None:
        components_df = edges_df.toDF("node", "component").limit(0)
    while not edges_df.isEmpty():
        edges_by_node = edges_df.groupBy(greatest("a", "b").alias("node"))
        new_roots_df = _find_roots(
            edges_by_node.agg(F.min(least("a", "b")).alias("component"))
        )
        lookup_df = build_component_lookup(new_roots_df)
        components_df = stage(
            relabel(components_df, "component", lookup_df).unionByName(new_roots_df)
        )
        edges_df = stage(
            relabel(relabel(edges_df, "a", lookup_df), "b", lookup_df)
            .filter("a != b")
            .distinct()
        )
    return components_df


def build_component_lookup(components_df: DataFrame) -> DataFrame:
    """Build the ``relabel`` lookup from a materialized table of ``node`` and ``component``."""
    lookup_df = components_df.select(
        col("node").alias("old"), col("component").alias("new")
    )
    return broadcast_if_small(lookup_df, 2 * components_df.count())


def relabel(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their component IDs."""
    joined_df = df.join(lookup_df, col(column) == col("old"), "left")
    return joined_df.withColumn(column, coalesce("new", column)).drop("old", "new")


def _find_roots(parents_df: DataFrame) -> DataFrame:
    """Resolve each node to its root by pointer jumping, in O(log(max depth)) iterations."""
    parents_df = stage(parents_df)
    while True:
        lookup_df = build_component_lookup(parents_df)
        ancestors_df = parents_df
        for _ in range(_HOPS_PER_PASS - 1):
            ancestors_df = relabel(ancestors_df, "component", lookup_df)
        updated_df = stage(
            relabel(
                ancestors_df.withColumn("before", col("component")),
                "component",
                lookup_df,
            )
        )
        parents_df = updated_df.select("node", "component")
        if updated_df.filter("component != before").isEmpty():
            return parents_df
