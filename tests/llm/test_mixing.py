import math
from collections import Counter

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, rows_of
from tests.llm.brute_force import xxhash64
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    create_df,
    random_text,
    with_conflicting_columns,
)
from viewmart.llm import queries
from viewmart.llm.mixing import MixRecipe, mix_sources, mixing_schedule

SOURCE_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "source": pa.string(), "text": pa.string()}
)
SOURCES = ["web"] * 900 + ["books"] * 200 + [""] * 70 + [None] * 30
ROWS = [
    (doc_id, source, random_text(doc_id, 5 + doc_id % 20))
    for doc_id, source in enumerate(SOURCES)
]
SOURCE_TOKEN_COUNTS = sum(
    (Counter({source: len(text.split())}) for _, source, text in ROWS), Counter()
)


def count_tokens_by_source(schedule) -> Counter:
    return sum((Counter({row.source: row.n_tokens}) for row in schedule), Counter())


def test_weights_match_target_entropy_and_samples_match_weights(spark, cluster_like):
    recipe = MixRecipe(
        target_entropy=0.9, max_epochs=100, budget_share=1, block_documents=8
    )
    schedule = mixing_schedule(
        create_df(cluster_like, ROWS, SOURCE_DOCUMENT_SCHEMA), recipe
    ).collect()
    weights = {row.source: row.weight for row in schedule}
    exponent = schedule[0].exponent
    assert -sum(
        weight * math.log(weight) for weight in weights.values()
    ) == pytest.approx(0.9 * math.log(4), abs=1e-6)
    first_half_tokens = count_tokens_by_source(
        row for row in schedule if row.position < 0.5
    )
    for source, sampled_tokens in count_tokens_by_source(schedule).items():
        assert weights[source] == pytest.approx(
            SOURCE_TOKEN_COUNTS[source] ** exponent
            / sum(n**exponent for n in SOURCE_TOKEN_COUNTS.values())
        )
        assert sampled_tokens == pytest.approx(
            weights[source] * SOURCE_TOKEN_COUNTS.total(), abs=13
        )
        assert first_half_tokens[source] == pytest.approx(sampled_tokens / 2, abs=20)
        repeat_counts = Counter(
            row.doc_id for row in schedule if row.source == source
        ).values()
        assert max(repeat_counts) - min(repeat_counts) <= 1
    reordered_df = mixing_schedule(
        create_df(spark, ROWS[::-1], SOURCE_DOCUMENT_SCHEMA).repartition(3), recipe
    )
    assert_same_rows(rows_of(reordered_df), list(map(tuple, schedule)))


def test_max_epochs_caps_upsampling_and_each_epoch_is_reshuffled(spark):
    schedule = mixing_schedule(
        create_df(spark, ROWS, SOURCE_DOCUMENT_SCHEMA),
        MixRecipe(1, 2, budget_share=1, block_documents=4),
    ).collect()
    assert count_tokens_by_source(schedule)[None] == 2 * SOURCE_TOKEN_COUNTS[None]
    assert max(row.epoch for row in schedule) == 1 and 0 < schedule[0].exponent < 1
    ordered_ids = [
        row.doc_id
        for row in sorted(schedule, key=lambda row: row.position)
        if row.source is None
    ]
    assert ordered_ids[:30] != ordered_ids[30:] and sorted(ordered_ids[:30]) == sorted(
        ordered_ids[30:]
    )


def test_schedule_matches_reference_implementation(spark):
    schedule = mixing_schedule(
        create_df(spark, ROWS, SOURCE_DOCUMENT_SCHEMA),
        MixRecipe(block_documents=8, seed=3),
    ).collect()
    raw_weights = {
        source: tokens ** schedule[0].exponent
        for source, tokens in SOURCE_TOKEN_COUNTS.items()
    }
    expected = []
    for source, raw_weight in raw_weights.items():
        quota = min(
            round(
                1.5
                * SOURCE_TOKEN_COUNTS.total()
                * raw_weight
                / sum(raw_weights.values())
            ),
            4 * SOURCE_TOKEN_COUNTS[source],
        )
        tokens_read = 0
        doc_lengths = {
            doc_id: len(text.split())
            for doc_id, doc_source, text in ROWS
            if doc_source == source
        }
        num_blocks, source_key = math.ceil(len(doc_lengths) / 8), (
            "" if source is None else f"={source}"
        )
        sort_keys = (
            (
                epoch,
                xxhash64(3, source_key, epoch, xxhash64(3, doc_id) % num_blocks),
                xxhash64(3, epoch, doc_id),
                doc_id,
            )
            for epoch in (i.to_bytes(4, "little") for i in range(4))
            for doc_id in doc_lengths
        )
        for epoch, _, _, doc_id in sorted(sort_keys):
            if (position := (tokens_read + doc_lengths[doc_id] / 2) / quota) < 1:
                expected.append(
                    (doc_id, source, doc_lengths[doc_id], epoch[0], position)
                )
            tokens_read += doc_lengths[doc_id]
    assert_same_rows([row[:5] for row in schedule], expected)


def test_skewed_null_ids_are_salted_and_preserved(cluster_like):
    rows = [
        (doc_id if doc_id % 3 else None, source, text)
        for doc_id, source, text in ROWS[:300]
    ]
    mixed_df = mix_sources(
        create_df(cluster_like, rows, SOURCE_DOCUMENT_SCHEMA), MixRecipe(budget_share=2)
    )
    assert_same_rows(rows_of(mixed_df.select(SOURCE_DOCUMENT_SCHEMA.names)), rows * 2)
    assert "_salt" in mixed_df._jdf.queryExecution().toString()


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="budget"):
        mixing_schedule(
            create_df(spark, ROWS[:5], SOURCE_DOCUMENT_SCHEMA),
            MixRecipe(max_epochs=2, budget_tokens=10_000),
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (None, "x y"),
        (3, "z"),
        (3, "z"),
        (4, random_text(1, 100_000)),
    ]
    input_df = with_conflicting_columns(create_df(spark, rows)).selectExpr(
        "*", "'a' AS source", "'old' AS epoch"
    )
    mixed_df = mix_sources(input_df, MixRecipe(budget_share=2))
    expected = [(doc_id, epoch) for doc_id in (None, 3, 3, 4) for epoch in (0, 1)]
    assert_same_rows(rows_of(mixed_df.select("doc_id", "epoch")), expected)
    assert_conflicting_columns_preserved(mixed_df)
    assert mix_sources(create_df(spark, [], SOURCE_DOCUMENT_SCHEMA)).count() == 0


def test_query_fills_token_budget(spark, tiny_folder):
    schedule = queries.mix_sources(spark, tiny_folder).collect()
    corpus_tokens = sum({row.doc_id: row.n_tokens for row in schedule}.values())
    assert count_tokens_by_source(schedule).total() == pytest.approx(
        1.5 * corpus_tokens, rel=0.05
    )
