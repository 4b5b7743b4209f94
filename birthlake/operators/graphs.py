"""Join-based graph traversals that use pointer jumping to cover long paths in few iterations.

Each iteration is materialized to shared storage and released once the next one has been written.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birthlake.operators.lookup import Lookup
from birthlake.storage import Intermediates, materialize

# Factor by which the walk length grows in each iteration.
STRIDE = 4


def _extend_walks(
    walks: DataFrame, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Extend each `(node, target, value)` walk by repeatedly appending the walk that starts at its target.

    `combine` merges the values of two consecutive walks. The `changed` column flags rows whose value was updated.
    """
    walk_lookup = Lookup.growing(walks, "node")
    extended = walks.withColumn("before", F.col("value"))
    for _ in range(STRIDE - 1):
        extended = walk_lookup.attach(
            extended, "target", target="target", further="value"
        )
        extended = extended.withColumn(
            "value", combine(F.col("value"), F.col("further"))
        )
    return extended.selectExpr("node", "target", "value", "value != before AS changed")


def find_cycles(
    edges: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Find the cycle each node reaches in a graph with exactly one outgoing `(node, target)` edge per node.

    Returns each `node` with `hub`, the minimum node on its cycle, and `landing`, an arbitrary node on that cycle.
    Every node on a cycle appears as the `landing` of at least one node.
    """
    walks = edges.selectExpr("node", "target", "node AS value")
    target_count = None
    with Intermediates(edges.sparkSession) as checkpoints:
        while True:
            walks, previous_target_count = (
                checkpoints.advance(_extend_walks(walks, F.least)),
                target_count,
            )
            target_count, changed_count = walks.agg(
                F.count_distinct("target"), F.count_if("changed")
            ).first()
            # The target set shrinks until only cycle nodes remain, and minimums change until walks cover their cycle.
            if target_count == previous_target_count and not changed_count:
                with_hubs = Lookup.growing(walks, "node").attach(
                    walks, "target", hub="value"
                )
                return materialize_fn(
                    with_hubs.selectExpr("node", "hub", "target AS landing")
                )


def count_hops(edges: DataFrame, goal_nodes: DataFrame) -> DataFrame:
    """Count the `hops` along `(node, target)` edges from each `node` to the nearest `node` in `goal_nodes`.

    Every path must reach a goal node.
    """
    flagged = Lookup.growing(goal_nodes.distinct(), "node").attach(
        edges, "node", goal="node"
    )
    checkpoints = Intermediates(edges.sparkSession)
    walks = checkpoints.add(
        flagged.selectExpr(
            "node", "coalesce(goal, target) AS target", "int(goal IS NULL) AS value"
        )
    )
    while True:
        walks = checkpoints.advance(_extend_walks(walks, operator.add))
        if walks.filter("changed").isEmpty():
            return walks.selectExpr("node", "value AS hops")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the undirected `(node, neighbour)` edges with a representative node of its `component`.

    Uses Boruvka's contraction: every node merges with one neighbour, which at least halves the number of
    non-isolated nodes. Choosing the neighbour by hash keeps the paths within each iteration short.
    """
    reversed_edges = edges.select(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    edge_checkpoints = Intermediates(edges.sparkSession)
    label_checkpoints = Intermediates(edges.sparkSession)
    active_edges = edge_checkpoints.add(
        edges.select("node", "neighbour").unionByName(reversed_edges).distinct()
    )
    labels = active_edges.select("node", F.col("node").alias("component")).distinct()
    active_edges = active_edges.filter("node != neighbour")
    while not active_edges.isEmpty():
        merge_edges = active_edges.groupBy("node").agg(
            F.min_by("neighbour", F.xxhash64("neighbour")).alias("target")
        )
        with Intermediates(edges.sparkSession) as temp_checkpoints:
            hub_lookup = Lookup.growing(
                find_cycles(temp_checkpoints.add(merge_edges), temp_checkpoints.add),
                "node",
            )
            relabelled = hub_lookup.attach(labels, "component", hub="hub")
            labels = label_checkpoints.advance(
                relabelled.selectExpr("node", "coalesce(hub, component) AS component")
            )
            contracted = hub_lookup.attach(
                hub_lookup.attach(active_edges, "node", node="hub"),
                "neighbour",
                neighbour="hub",
            )
            active_edges = edge_checkpoints.advance(
                contracted.filter("node != neighbour").distinct()
            )
    return labels
