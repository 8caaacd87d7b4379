"""Initial partitioning for the Jaccard join, based on shared rare shingles.

Nearly all document pairs are disjoint and at distance 1, so a bounded number of pivots cannot partition a whole
corpus. Two exact filters produce the initial regions instead. First, sets with too many unique shingles are pruned,
since they cannot be similar to any other set. Second, prefix filtering: two similar sets share one of their rarest
shingles (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008), and the sets containing
that shingle are assigned to the same pivot. No step enumerates pairs of sets.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from viewmart.functions.expressions import named_columns
from viewmart.operators.skew import lookup_join
from viewmart.sources.scratch import materialize


def probe_length(size: int, similarity: Fraction) -> int:
    """Return how many of a set's lowest hashes ``find_candidate_sets`` needs."""
    return min(size, math.ceil(2 * (1 - similarity) * size))


def find_candidate_sets(probes: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the set_id of each set that may be similar to another.

    ``probes`` has columns set_id, n_shingles, n_probed and ``probe``. Similar sets differ in at most
    ``1 - similarity`` of their shingles, which is half a probe. Their probes therefore share at least that many
    shingles, or the entire intersection if the probes cover the full sets.
    """
    by_shingle = probes.selectExpr("set_id", "explode(probe) AS shingle").groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        *named_columns(set_id="min(set_id)", holders="count(*)")
    ).filter("holders = 1")
    unique_counts = probes.drop("probe").join(
        unique_shingles.groupBy("set_id").count(), "set_id", "left"
    )
    min_shared = min(1 - similarity, similarity)
    is_candidate = f"(n_probed - coalesce(count, 0)) * {min_shared.denominator} >= n_shingles * {min_shared.numerator}"
    return unique_counts.filter(is_candidate).select("set_id")


def assign_initial_regions(prefixes: DataFrame, similarity: Fraction) -> DataFrame:
    """Return (pivot, set_id) assignments such that any two similar sets share a pivot.

    ``prefixes`` is the output of ``select_rarest_shingles``.
    """
    shingles = prefixes.groupBy("shingle").agg(
        *named_columns(pivot="min(rank)", smallest="min(size)", holders="count(*)")
    )
    postings = lookup_join(
        prefixes, shingles.filter("holders > 1"), "shingle", spread_by="rank.set_id"
    )
    # Positional filter: if this is the rarest shingle two sets share, their overlap must fit in the suffix starting here.
    numerator = similarity.numerator
    denominator = similarity.denominator
    postings = postings.filter(
        f"remaining * {numerator + denominator}L >= (size + smallest) * {numerator}L"
    )
    assignments = postings.groupBy(*named_columns(set_id="rank.set_id")).agg(
        *named_columns(pivots="collect_set(pivot)")
    )
    assignments = materialize(
        assignments.selectExpr(
            "set_id", "array_min(pivots) AS best", "explode(pivots) AS pivot"
        )
    )

    # A near-duplicate cluster has many small regions nested in one large region. Reassigning each entire region to
    # the best pivot of any of its members preserves every pair and leaves most sets in a single region.
    merges = (
        assignments.groupBy("pivot")
        .agg(*named_columns(target="min(best).set_id", members="count(*)"))
        .filter("members > 1")
    )
    return (
        lookup_join(assignments, merges, "pivot", spread_by="set_id")
        .selectExpr("target AS pivot", "set_id")
        .distinct()
    )


def assign_neighbourhoods(
    members: DataFrame, prefixes: DataFrame, similarity: Fraction
) -> DataFrame:
    """Replicate each (region, set_id, is_open) row for every neighbourhood ``host`` it must be compared under.

    Two similar members of a region share a host if either is open (not linked to the pivot). Sets sharing a shingle
    are grouped only if one of them is open, and a set is pruned from the group if the others are too large for its
    suffix from that shingle to reach the required overlap.
    """
    max_match_size = f"remaining * {similarity.numerator + similarity.denominator}L div {similarity.numerator} - size AS reach"
    postings = members.join(
        prefixes.selectExpr("rank.set_id", "size", "shingle", max_match_size), "set_id"
    )
    postings = materialize(
        postings.selectExpr(
            *members.columns, "size", "reach", "xxhash64(region, shingle) AS meeting"
        )
    )
    bounds = postings.groupBy("meeting").agg(
        *named_columns(smallest="min(size)", widest="max(reach)", holders="count(*)")
    )
    candidates = lookup_join(
        postings, bounds.filter("holders > 1"), "meeting", spread_by="set_id"
    )
    candidates = materialize(
        candidates.filter("reach >= smallest AND size <= widest").select(
            *postings.columns
        )
    )
    open_set_aggs = named_columns(
        host="min(set_id) FILTER (WHERE is_open)",
        smallest="min(size) FILTER (WHERE is_open)",
        widest="max(reach) FILTER (WHERE is_open)",
        holders="count(*)",
    )
    hosts = (
        candidates.groupBy("meeting")
        .agg(*open_set_aggs)
        .filter("holders > 1 AND host IS NOT NULL")
    )
    assignments = lookup_join(candidates, hosts, "meeting", spread_by="set_id")
    return (
        assignments.filter("is_open OR reach >= smallest AND size <= widest")
        .select(*members.columns, "host")
        .distinct()
    )


def select_rarest_shingles(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each set's prefix: the shared shingles that could be the rarest it has in common with a similar set.

    ``rank`` orders sets by descending mean shingle frequency, so those at the centre of their cluster come first.
    Unique shingles lower that mean, so an original ranks ahead of its edited copies.
    """
    postings = sets.selectExpr(
        "set_id", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(*named_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    with_frequency = lookup_join(
        postings, shared_shingles, "shingle", spread_by="set_id"
    ).repartition("set_id")
    sorted_sets = with_frequency.groupBy("set_id", "size").agg(
        *named_columns(
            ordered="sort_array(collect_list(struct(holders, shingle))).shingle",
            held="sum(holders)",
        )
    )
    min_overlap = f"(size * {similarity.numerator}L + {similarity.denominator - 1}) div {similarity.denominator}"
    prefixes = sorted_sets.select(
        "size",
        *named_columns(
            rank="struct(-held / size AS remoteness, set_id)",
            n_shared="size(ordered)",
            prefix=f"slice(ordered, 1, CAST(greatest(n_shared - {min_overlap} + 1, 0) AS INT))",
        ),
    )
    exploded = prefixes.selectExpr(
        "rank", "size", "n_shared", "posexplode(prefix) AS (place, shingle)"
    )
    return exploded.selectExpr(
        "rank", "size", "shingle", "n_shared - place AS remaining"
    )
