"""Graph algorithms over a node table (``id``) and an edge table (``src``, ``dst``)."""

from itertools import count

from pyspark.sql import DataFrame

from viewmart.functions.expressions import literal, named_columns
from viewmart.operators.skew import lookup_join, repeated_lookup
from viewmart.sources.scratch import materialize, materialize_with_metrics

_ITERATIONS_PER_CHECKPOINT = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute each node's PageRank ``score``, weighted by edge ``weight``.

    Runs exactly ``iterations`` iterations from a uniform distribution. The teleport mass (``1 - damping`` of every
    score, plus the full score of dangling nodes) is redistributed to all nodes through a virtual node. This avoids
    a global sum: each iteration is one join and one shuffle of partial sums, and several iterations run as one job.
    """
    out_weights = edges.groupBy(*named_columns(id="src")).agg(
        *named_columns(outflow="sum(weight)")
    )
    teleport_expr = f"if(outflow IS NULL, 1, 1 - {literal(damping)}) AS spill"
    nodes, metrics = materialize_with_metrics(
        nodes.join(out_weights, "id", "left").selectExpr("*", teleport_expr),
        size="count(*)",
        lowest="min(id)",
        spill="avg(spill)",
    )
    if not metrics["size"]:
        return nodes.selectExpr("id", "0D AS score")
    virtual_id = f"{metrics['lowest'] - 1}L"
    uniform_prob = literal(1 / metrics["size"])
    transitions = _build_transitions(nodes, edges, damping, virtual_id, uniform_prob)
    source_ids = edges.select("src").union(nodes.selectExpr(virtual_id))

    scores = nodes.selectExpr("id AS src", f"{uniform_prob} AS score")
    scores = scores.union(
        nodes.sparkSession.sql(f"SELECT {virtual_id}, {literal(metrics['spill'])}")
    )
    with repeated_lookup(
        transitions, "src", spread_by="dst", probe=source_ids
    ) as join_transitions:
        for iteration in range(1, iterations + 1):
            scores = (
                join_transitions(scores)
                .groupBy(*named_columns(src="dst"))
                .agg(*named_columns(score="sum(share * score)"))
            )
            if iteration == iterations or iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = materialize(scores)
    return scores.filter(f"src != {virtual_id}").toDF("id", "score")


def _build_transitions(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float,
    virtual_id: str,
    uniform_prob: str,
) -> DataFrame:
    """Build the transition matrix, including the virtual node: the ``share`` of each ``src`` score sent to ``dst``."""
    edge_shares = lookup_join(
        edges, nodes.withColumnRenamed("id", "src"), "src", spread_by="dst"
    )
    edge_shares = edge_shares.selectExpr(
        "src", "dst", f"{literal(damping)} * weight / outflow AS share"
    )
    transitions = edge_shares.unionByName(
        nodes.selectExpr(
            f"{virtual_id} AS src", "id AS dst", f"{uniform_prob} AS share"
        )
    )

    # Feed the virtual node from each node's sources so that its mass does not lag the scores by an iteration.
    with_teleport = lookup_join(
        transitions,
        nodes.selectExpr("id AS dst", "spill"),
        "dst",
        spread_by="src",
        probe=edges,
    )
    return transitions.unionByName(
        with_teleport.groupBy("src").agg(
            *named_columns(dst=virtual_id, share="sum(share * spill)")
        )
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``component``, labelled by its lowest id, and its ``size``. Edge direction is ignored.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): every node merges into its neighbour
    with the lowest hash. The graph shrinks by a constant factor per pass, so long chains take logarithmic time.
    """
    remaining_edges = edges.filter("src != dst").selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)"
    )
    levels = []
    for seed in count():
        edges, metrics = materialize_with_metrics(remaining_edges, size="count(*)")
        if not metrics["size"]:
            break
        min_neighbours = edges.groupBy("src").agg(
            *named_columns(dst=f"min_by(dst, xxhash64({seed}, dst))")
        )
        root_expr = f"if(xxhash64({seed}, dst) < xxhash64({seed}, src), dst, src)"
        levels.append(
            materialize(min_neighbours.selectExpr("src AS id", f"{root_expr} AS root"))
        )
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "src", levels[-1], "dst", edges),
            "dst",
            levels[-1],
            "src",
            edges,
        )
        remaining_edges = contracted.filter("src != dst").distinct()

    roots = nodes.selectExpr("id", "id AS root")
    if levels:
        resolved_roots = levels.pop()
        for level in reversed(levels):
            resolved_roots = _replace_with_roots(
                level, "root", resolved_roots, "id", level
            )
        roots = materialize(
            nodes.join(resolved_roots, "id", "left").selectExpr(
                "id", "coalesce(root, id) AS root"
            )
        )
    components = roots.groupBy("root").agg(
        *named_columns(component="min(id)", size="count(*)")
    )
    return lookup_join(roots, components, "root", spread_by="id").drop("root")


def _replace_with_roots(
    rows: DataFrame, column: str, roots: DataFrame, spread_by: str, probe: DataFrame
) -> DataFrame:
    """Replace the ids in ``column`` with their roots, leaving unmatched ids unchanged."""
    root_lookup = roots.selectExpr(f"id AS {column}", "root AS _root")
    joined = lookup_join(
        rows, root_lookup, column, "left", spread_by=spread_by, probe=probe
    )
    return joined.selectExpr(spread_by, f"coalesce(_root, {column}) AS {column}")
