"""Connected components by alternating small-star and large-star steps (Kiveris et al., SoCC 2014).

The steps rewire every node towards the minimum ID in its component. Duplicate clusters are already nearly
star-shaped and converge in a few steps; the worst case is O(log^2 n) steps for a graph of size n.
"""

from itertools import cycle

from pyspark.sql import DataFrame

from viewmart.functions.expressions import named_columns
from viewmart.operators.skew import lookup_join
from viewmart.sources.scratch import materialize_with_metrics


def find_component_roots(pairs_df: DataFrame) -> DataFrame:
    """Given (``left``, ``right``) edges, map each non-root ``node`` to ``root``, the minimum ID in its component."""
    directed_df = pairs_df.filter("left != right").selectExpr(
        "greatest(left, right) AS node", "least(left, right) AS root"
    )
    edges, metrics = materialize_with_metrics(directed_df, size="count(*)")
    unchanged_steps = 0 if metrics["size"] else 2
    steps = cycle([_small_star, _large_star])
    while unchanged_steps < 2:
        edges, metrics = materialize_with_metrics(
            next(steps)(edges.select("node", "root")), moves="count_if(moved)"
        )
        unchanged_steps = 0 if metrics["moves"] else unchanged_steps + 1
    return edges.select("node", "root").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*named_columns(lowest="min(root)"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and rewire its other lower-ID neighbours to that minimum."""
    joined_df = lookup_join(edges, _min_neighbours(edges), "node", spread_by="root")
    rewired_df = joined_df.selectExpr(
        "if(root = lowest, node, root) AS node",
        "lowest AS root",
        "root != lowest AS moved",
    )
    return rewired_df.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Rewire each node's higher-ID neighbours to the minimum ID among the node and its neighbours."""
    joined_df = lookup_join(
        edges,
        _min_neighbours(edges).toDF("root", "lowest"),
        "root",
        "left",
        spread_by="node",
    )
    return joined_df.selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )
