"""Connected components, labelled by their minimum node ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthlake.operators.lookup import Lookup
from birthlake.storage import Intermediates


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each node to its component's root (minimum node), given `(node, parent)` edges with `parent < node`.

    Roots have no output row. Each iteration links a node to its minimum parent, shortcuts to that parent's minimum
    parent, and rewires the node's other edges to connect its parents (algorithm A of Liu and Tarjan, 2019). The edge
    count never grows, the iteration count is polylogarithmic, and no task collects a component or a node's edges.
    """
    intermediates = Intermediates(edges_df.sparkSession)
    edges_df = intermediates.advance(edges_df.select("node", "parent").distinct())
    while True:
        min_parent_lookup = Lookup.growing(
            edges_df.groupBy("node").agg(F.min("parent").alias("least")), "node"
        )
        joined_df = min_parent_lookup.attach(
            min_parent_lookup.attach(edges_df, "node", adopted="least"),
            "parent",
            above="least",
        )
        new_src = F.when(F.col("parent") == F.col("adopted"), F.col("node")).otherwise(
            F.col("adopted")
        )
        new_dst = F.coalesce("above", "parent")
        has_changed = (F.col("parent") != F.col("adopted")) | F.col("above").isNotNull()
        edges_df = intermediates.advance(
            joined_df.filter(new_src != new_dst)
            .groupBy(
                F.greatest(new_src, new_dst).alias("node"),
                F.least(new_src, new_dst).alias("parent"),
            )
            .agg(F.bool_or(has_changed).alias("changed"))
        )
        if edges_df.filter("changed").isEmpty():
            return edges_df.drop("changed")
        edges_df = edges_df.drop("changed")
