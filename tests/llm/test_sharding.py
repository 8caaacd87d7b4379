from collections import Counter

import pytest
import xxhash

from tests.comparing import assert_same_rows, rows_of
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    create_df,
    random_text,
    with_conflicting_columns,
)
from viewmart.llm import queries, sharding
from viewmart.llm.sharding import (
    ShardTable,
    assign_shards,
    find_moved_keys,
    write_shards,
)

NAMES = [f"s{i}" for i in range(10)]


def test_slots_are_distributed_evenly_or_by_weight():
    assert set(Counter(ShardTable.fill(NAMES, 1009).owners).values()) == {100, 101}
    assert ShardTable.fill(NAMES, 1009) == ShardTable.fill(reversed(NAMES), 1009)
    assert Counter(ShardTable.fill({"a": 1, "b": 3}, 1009).owners) == {0: 252, 1: 757}


@pytest.mark.parametrize("slots", [11, 251])
def test_shard_table_matches_reference_implementation(slots):
    preferences = [list(sharding._iter_preferred_slots(name, slots)) for name in NAMES]
    owners = {}
    assert all(sorted(permutation) == list(range(slots)) for permutation in preferences)
    for i in range(slots):
        free_slots = [
            slot for slot in preferences[i % len(NAMES)] if slot not in owners
        ]
        owners[free_slots[0]] = i % len(NAMES)
    assert dict(enumerate(ShardTable.fill(NAMES, slots).owners)) == owners


@pytest.mark.parametrize(
    "shards, slots",
    [(NAMES, 1000), (NAMES, 7), ([], 7), ({"a": 0}, 7), (NAMES, 2**31 - 1)],
)
def test_rejects_invalid_shard_table_config(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, slots)


def test_removing_shard_remaps_few_keys_from_other_shards(spark):
    moved_keys = find_moved_keys(
        spark.range(20_000), "id", ShardTable.fill(NAMES), ShardTable.fill(NAMES[1:])
    ).collect()
    from_removed_shard = Counter(row.old_shard == "s0" for row in moved_keys)
    assert (
        from_removed_shard[True] == pytest.approx(2000, rel=0.1)
        and from_removed_shard[False] < 200
    )


def test_edge_case_rows_are_written_to_expected_shards(cluster_like, tmp_path):
    shard_table = ShardTable.fill(NAMES, 101)
    rows = [
        (None, "a"),
        (-1, None),
        (2**62, ""),
        (5, "b"),
        (5, "b"),
        (6, random_text(1, 100_000)),
    ]

    def get_expected_shard(key: int | None) -> str:
        key_hash = (
            42
            if key is None
            else int.from_bytes(xxhash.xxh64_digest(str(key).encode(), 42), signed=True)
        )
        return shard_table.shards[shard_table.owners[key_hash % 101]]

    input_df = with_conflicting_columns(create_df(cluster_like, rows)).selectExpr(
        "*", "0 AS shard", "'x' AS slot"
    )
    write_shards(input_df, "doc_id", shard_table, str(tmp_path / "out"))
    output_df = cluster_like.read.parquet(str(tmp_path / "out"))
    assert_same_rows(
        rows_of(output_df.select("doc_id", "text", "shard")),
        [(*row, get_expected_shard(row[0])) for row in rows],
    )
    assert_conflicting_columns_preserved(output_df)
    assert (
        assign_shards(create_df(cluster_like, []), "doc_id", shard_table).count() == 0
    )


def test_query_shards_every_document_without_shuffle(cluster_like, small_folder):
    sharded_df = queries.shard_documents(cluster_like, small_folder)
    assert (
        "partitioning" not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        sharded_df.select("doc_id").distinct().count()
        == sharded_df.filter("shard IS NOT NULL").count()
        == 1000
    )
