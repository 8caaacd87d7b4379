"""Property-based tests for overlap counting within a single tile."""

from collections import defaultdict
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import nearest_by_jaccard
from tests.comparing import rows_of
from viewmart.operators import overlap_tile


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    members=st.lists(st.sets(st.integers(-3, 20), min_size=1), min_size=1, max_size=12),
    k=st.integers(1, 4),
    min_shared=st.integers(1, 3),
    steps_per_chunk=st.sampled_from([1, 30, 10_000]),
)
def test_count_tile_overlaps_matches_brute_force(
    members, k, min_shared, steps_per_chunk
):
    members_by_item = defaultdict(set)
    for member, items in enumerate(members):
        for item in items:
            members_by_item[item].add(member)
    item_lists = [
        [{"item": item, "size": len(members_by_item[item])} for item in items]
        for items in members
    ]
    is_whole_flags = [True] * len(members)
    tile = pa.table(
        {"near_items": item_lists, "far_items": item_lists, "is_whole": is_whole_flags}
    )

    with patch.object(overlap_tile, "_STEPS_PER_CHUNK", steps_per_chunk):
        actual = rows_of(overlap_tile.count_tile_overlaps(tile, k, min_shared))
    expected = [
        (item, neighbor, overlap)
        for item, _, neighbor, overlap, _ in nearest_by_jaccard(
            members_by_item, k, min_shared
        )
    ]
    assert sorted(
        (item, neighbor, overlap) for item, neighbor, _, overlap in actual
    ) == sorted(expected)
