"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, least, when

from ingestlens.operators.reuse import (
    broadcast_if_small,
    join_lookup,
    materialize,
    materialize_and_observe,
)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    Edges must satisfy `high` > `low`. Roots themselves are omitted. The number of iterations is
    roughly logarithmic in the longest path, and the edge count never increases. Neighbours are only
    aggregated to their min and max, so no task has to hold a full adjacency list.
    """
    node = col("node")
    neighbour = col("other")
    min_neighbour = col("least")
    edges = materialize(edges.select("high", "low").distinct())
    while True:
        symmetric_edges = edges.toDF("node", "other").union(edges.select("low", "high"))
        bounds = symmetric_edges.groupBy("node").agg(
            F.min(neighbour).alias("least"), F.max(neighbour).alias("most")
        )
        is_unconverged = (min_neighbour < node) & (min_neighbour != col("most"))
        bounds, (n_nodes, n_unconverged) = materialize_and_observe(
            bounds, array(count("*"), count_if(is_unconverged))
        )
        if not n_unconverged:
            return edges.toDF("node", "root")
        # Large-star: connect each larger neighbour to the minimum of the node and its neighbours.
        large_star = symmetric_edges.filter(neighbour > node)
        large_star = large_star.join(broadcast_if_small(bounds, n_nodes), "node")
        large_star = large_star.select(
            neighbour.alias("node"), least(node, min_neighbour).alias("other")
        )
        large_star = materialize(large_star.distinct())
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        centres = large_star.groupBy("node").agg(F.min(neighbour).alias("least"))
        small_star = join_lookup(large_star, centres, ["node"])
        high = when(neighbour == min_neighbour, node).otherwise(neighbour)
        edges = materialize(
            small_star.select(high.alias("high"), min_neighbour.alias("low"))
        )
