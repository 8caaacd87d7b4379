"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import combinations


def page_rank_scores(
    nodes: Collection[int], edges: Mapping[tuple[int, int], int], iterations: int
) -> list[tuple]:
    out_weights = Counter()
    for (source, _), weight in edges.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return list(scores.items())


def components(nodes: Iterable[int], edges: Iterable[tuple[int, int]]) -> list[tuple]:
    """Return connected components as (node, lowest node in the component, component size) rows."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def nearest_by_jaccard(
    audiences: Mapping[int, set], k: int, min_shared: int
) -> list[tuple]:
    """Return each item's top-k Jaccard neighbours as (item, rank, neighbour, shared count, similarity) rows."""
    rows = []
    for item, members in audiences.items():
        neighbours = [
            (
                other_item,
                len(members & other_members),
                len(members & other_members) / len(members | other_members),
            )
            for other_item, other_members in audiences.items()
            if other_item != item and len(members & other_members) >= min_shared
        ]
        neighbours.sort(key=lambda neighbour: (-neighbour[2], neighbour[0]))
        rows += [
            (item, rank, *neighbour) for rank, neighbour in enumerate(neighbours[:k], 1)
        ]
    return rows


def greedy_cover(memberships: Iterable[tuple[int, int]], k: int) -> list[tuple]:
    """Return greedy maximum coverage as (item, rank, new members, cumulative members, audience size) rows."""
    audiences, covered, selected = defaultdict(set), set(), []
    for member, item in memberships:
        audiences[item].add(member)
    while len(selected) < k and any(
        audience - covered for audience in audiences.values()
    ):
        item = max(sorted(audiences), key=lambda item: len(audiences[item] - covered))
        new_members = audiences[item] - covered
        covered |= new_members
        selected.append(
            (
                item,
                len(selected) + 1,
                len(new_members),
                len(covered),
                len(audiences[item]),
            )
        )
    return selected


def violations(
    rows: Sequence[tuple], determinant: Sequence[int], dependent: int
) -> int:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[i] for i in determinant)].append(row[dependent])
    return sum(
        len(values) - max(Counter(values).values())
        for values in groups.values()
        if len(values) > 1
    )


def dependencies(
    names: Sequence[str], rows: Sequence[tuple], tolerance_pct: int = 1
) -> list[tuple]:
    """Return minimal functional dependencies as (determinant, dependent, violations), testing all column subsets."""
    results = []
    for dependent, name in enumerate(names):
        other_indices = [i for i in range(len(names)) if i != dependent]
        subsets = (
            indices
            for size in range(len(names))
            for indices in combinations(other_indices, size)
        )
        counts = {
            frozenset(names[i] for i in indices): violations(rows, indices, dependent)
            for indices in subsets
        }
        determinants = [
            columns
            for columns, count in counts.items()
            if 100 * count <= tolerance_pct * len(rows)
        ]
        minimal = (
            columns
            for columns in determinants
            if not any(other < columns for other in determinants)
        )
        results += [
            (",".join(sorted(columns)), name, counts[columns]) for columns in minimal
        ]
    return results
