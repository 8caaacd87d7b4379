import os
import random
import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.samples import create_df, random_text, stored, with_conflicting_columns
from viewmart.llm import packing, queries, tokens
from viewmart.llm.configuration_lp import solve_relaxation
from viewmart.llm.packing_patterns import plan_patterns

# Synthetic texts covering tokenizer edge cases.
TEXTS = [
    None,
    "",
    " \n",
    "It's  A\tte\u0301st \u0301'll <|endoftext|>ΟΔΟΣ 12\xa03 😀!!\x1c\x00",
    "x" * 9000,
]
TEXTS += [random_text(1, 3000), "J\u030c. <|ENDOFTEXT|>. Él, él. a.. 1. 'S. A'S! . ÀB?"]


def tokenizer_path(name: str = tokens.DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_token_ids(
    texts: list[str | None], name: str = tokens.DEFAULT_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(chunk),
            struct.pack(f"<{len(chunk)}I", *chunk),
        )
        for (doc_id, _), ids in zip(
            rows, reference_token_ids([text for _, text in rows])
        )
        for start in range(0, len(ids) + 1, capacity)
        for chunk in [[*ids, 1][start : start + capacity]]
    ]


def collect_sequences(packed_chunks: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for chunks in sequences.values():
        *offsets, total = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and total <= capacity
    return sequences


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 100)
    encoder = tokens.TextEncoder(tokenizer_path(name))
    for texts in (TEXTS[:3], TEXTS[:4], TEXTS, TEXTS[::-1]):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == reference_token_ids(texts, name)


def count_planned_sequences(histogram: dict[int, int], capacity: int) -> int:
    """Count planned sequences, asserting that the patterns fit the capacity and exactly cover the histogram."""
    patterns = plan_patterns(histogram, capacity)
    planned_counts = Counter()
    for pattern in patterns:
        assert sum(pattern.lengths) <= capacity
        planned_counts.update(
            {
                length: copies * pattern.count
                for length, copies in Counter(pattern.lengths).items()
            }
        )
    assert planned_counts == histogram
    return sum(pattern.count for pattern in patterns)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(bin_index)
                if bin_index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def exhaustive_optimum(lengths: list[int], capacity: int) -> int:
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*loads[:bin_index], load + length, *loads[bin_index + 1 :])))
            for loads in packings
            for bin_index, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, packings))


@settings(deadline=None, max_examples=20)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**12) | st.integers(1, 5)))
def test_patterns_exactly_cover_histogram(histogram):
    count_planned_sequences(histogram, 50)


def test_lp_solves_best_fit_decreasing_worst_case():
    assert (
        count_planned_sequences(
            {2049: 6000, 1026: 6000, 1025: 6000, 1022: 12_000}, 4096
        )
        <= 9001
    )


@pytest.mark.parametrize(
    "frequent", [(2049, 1026, 1025, 1022, 1022), (2050, 1030, 1024, 1016, 1016)]
)
@pytest.mark.parametrize("rare", [252, 253, 900])
def test_rare_lengths_do_not_degrade_packing_of_frequent_lengths(frequent, rare):
    lengths = [*frequent * 6000, *range(1, rare + 1)]
    assert (
        count_planned_sequences(Counter(lengths), 4096)
        <= 9010 + sum(range(rare + 1)) / 4096
    )


@settings(deadline=None, max_examples=4)
@given(
    st.lists(st.integers(400, 3000), min_size=1, max_size=4),
    st.integers(150, 399),
    st.integers(0, 99),
)
def test_plan_is_no_worse_than_best_fit_decreasing_with_many_distinct_lengths(
    peaks, spread, seed
):
    rng = random.Random(seed)
    lengths = [rng.choice(peaks) + rng.randint(-spread, spread) for _ in range(5000)]
    assert count_planned_sequences(Counter(lengths), 4096) <= best_fit_decreasing(
        lengths, 4096
    )


def test_plan_is_near_optimal_on_small_cases_where_best_fit_is_suboptimal():
    rng = random.Random(0)
    cases = ([rng.randint(4, 13) for _ in range(8)] for _ in range(300))
    hard_cases = [
        (case, optimum)
        for case in cases
        if (optimum := exhaustive_optimum(case, 24)) < best_fit_decreasing(case, 24)
    ]
    optimality_gaps = [
        count_planned_sequences(Counter(case), 24) - optimum
        for case, optimum in hard_cases
    ]
    assert (
        len(hard_cases) == 20
        and min(optimality_gaps) == 0
        and sum(optimality_gaps) <= 1
    )


def test_lp_relaxation_is_close_to_lower_bound():
    demand = Counter(random.Random(0).choices(range(65, 128), k=50_000))
    relaxation = solve_relaxation(demand, 256)
    volume_bound = sum(size * count for size, count in demand.items()) / 256
    assert (
        1.02 * volume_bound
        < relaxation.lower_bound
        <= sum(relaxation.usage.values())
        < 1.002 * relaxation.lower_bound
    )


def test_edge_case_rows_round_trip_through_packing(cluster_like):
    rows = [*enumerate(TEXTS), (None, "a " * 63), (None, "a " * 64), (3, TEXTS[3])]
    chunks_df = packing.chunk_documents(
        with_conflicting_columns(create_df(cluster_like, rows)), capacity=64
    )
    packed_df = packing.pack_chunks(
        chunks_df.selectExpr("*", "'old' AS offset", "'kept' AS rank"), 64
    )
    results = packed_df.collect()
    assert_same_rows(
        [tuple(chunk)[:6] for chunk in results],
        [(*chunk, "kept") for chunk in reference_chunks(rows, 64)],
    )
    expected = {
        sequence_id: b"".join(chunk.ids for chunk in chunks)
        for sequence_id, chunks in collect_sequences(results, 64).items()
    }
    assert (
        dict(
            packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
        )
        == expected
    )
    assert packing.build_packing_plan(create_df(cluster_like, [])).count() == 0


def test_query_uses_minimum_number_of_sequences(spark, small_folder):
    packed_chunks = queries.pack_documents(spark, small_folder).collect()
    expected = reference_chunks(
        stored(small_folder, "documents", "doc_id", "text"), 4096
    )
    assert_same_rows(
        [tuple(chunk)[:5] for chunk in packed_chunks],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected],
    )
    assert len(collect_sequences(packed_chunks, 4096)) == -(
        -sum(chunk.length for chunk in packed_chunks) // 4096
    )
