"""Score the bipartite graph of lexical patterns and their instances (Agichtein and Gravano, "Snowball", 2000).

A pattern is reliable for a kind if nearly all its occurrences match instances of that kind, and an instance is assigned
a kind if reliable patterns match it. Starting from seeds, the two are scored alternately, so instances found by one
pattern provide evidence for others. A pattern's own vote is excluded from the evidence an instance provides for it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from viewmart.functions.expressions import literal, named_columns
from viewmart.operators.skew import lookup_join
from viewmart.sources.scratch import materialize, materialize_with_metrics

_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class BootstrapSettings:
    """Bootstrapping limits. A reliable pattern needs ``min_instances`` distinct instances and ``min_confidence``.

    Each of the ``max_rounds`` iterations can expand one hop farther from the seeds, at the risk of semantic drift.
    """

    min_instances: int = 3
    min_confidence: float = 0.5
    max_rounds: int = 4

    def __post_init__(self):
        if (
            min(self.min_instances, self.max_rounds) < 1
            or not 0 < self.min_confidence < 1
        ):
            raise ValueError(
                "instances and rounds must be positive, and the confidence must lie between 0 and 1"
            )


def score_graph(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the reliable patterns and the non-seed instances they match, each with a ``kind`` and ``confidence``.

    ``edges`` has one row per (pattern, instance), with the pair's ``mentions`` and the pattern's corpus-wide
    ``occurrences``. ``seeds`` has one row per instance, with its kind. Each instance gets only its most likely kind.
    """
    edges = materialize(
        lookup_join(edges, seeds, "instance", "left", spread_by="pattern")
    )
    seeded = edges.filter("kind IS NOT NULL").selectExpr("*", "1D AS belief")
    unlabelled = edges.filter("kind IS NULL")
    unlabelled = unlabelled.drop("kind")
    evidence = seeded
    previous_total = 0.0
    for _ in range(settings.max_rounds):
        patterns, metrics = materialize_with_metrics(
            _select_reliable_patterns(evidence, settings),
            total="coalesce(sum(confidence), 0)",
        )
        votes = lookup_join(
            unlabelled,
            patterns.select("pattern", "kind", "confidence"),
            "pattern",
            spread_by="instance",
        )
        votes = materialize(
            votes.selectExpr(
                "pattern", "instance", "kind", "log1p(-confidence) AS own_doubt"
            )
        )
        log_error_probs = materialize(
            votes.groupBy("instance", "kind").agg(
                *named_columns(doubt="sum(own_doubt)")
            )
        )
        if metrics["total"] <= previous_total + _CONVERGENCE_TOLERANCE:
            break
        previous_total = metrics["total"]
        scored_edges = lookup_join(
            unlabelled, log_error_probs, "instance", spread_by="pattern"
        )
        scored_edges = scored_edges.join(votes, ["pattern", "instance", "kind"], "left")
        leave_one_out = scored_edges.selectExpr(
            *edges.columns, "-expm1(doubt - coalesce(own_doubt, 0)) AS belief"
        )
        evidence = seeded.unionByName(leave_one_out.filter("belief > 0"))
    best_kind_columns = named_columns(
        kind="min_by(kind, (round(doubt, 9), kind))", confidence="-expm1(min(doubt))"
    )
    return patterns, log_error_probs.groupBy("instance").agg(*best_kind_columns)


def _select_reliable_patterns(
    evidence: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return patterns that meet the thresholds, scored by their precision for a kind discounted by n / (n + 1).

    Here n counts distinct instances, so duplicate pages add no evidence.
    """
    precision = "sum(belief * mentions / occurrences)"
    scored = evidence.groupBy("pattern", "kind").agg(
        *named_columns(
            instances="count(*)",
            confidence=f"round({precision} * count(*) / (count(*) + 1), 12)",
        )
    )
    return scored.filter(
        f"instances >= {settings.min_instances} AND confidence >= {literal(settings.min_confidence)}"
    )
