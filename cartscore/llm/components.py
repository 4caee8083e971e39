"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from cartscore.llm.frames import materialise


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to the minimum ID in its `component`.

    Each iteration points every node to its smallest neighbour's smallest neighbour (pointer
    jumping) and reconnects its other smaller neighbours to the smallest. This preserves the
    components while flattening them into star graphs. Minima use map-side aggregation and joins
    read materialised tables, so a high-degree node doesn't skew the work onto one task. Self-loops
    and edges with a null endpoint are ignored.
    """
    oriented_df = edge_list_df.toDF("a", "b").select(
        greatest("a", "b"), least("a", "b")
    )
    edges_df = materialise(
        oriented_df.toDF("node", "parent").filter("node != parent"), "links"
    )
    while True:
        min_parents_df = materialise(
            edges_df.groupBy("node").agg(F.min("parent").alias("least")), "parents"
        )
        grandparents_df = min_parents_df.toDF("least", "next")
        shortcut_edges_df = min_parents_df.join(
            grandparents_df, "least", "left"
        ).selectExpr(
            "node", "coalesce(next, least) AS parent", "next IS NOT NULL AS moved"
        )
        rewired_edges_df = (
            edges_df.join(min_parents_df, "node")
            .filter("parent != least")
            .select("parent", "least", lit(True))
            .distinct()
        )
        edges_df = materialise(shortcut_edges_df.union(rewired_edges_df), "links")
        if edges_df.filter("moved").isEmpty():
            return edges_df.select("node", col("parent").alias("component"))
