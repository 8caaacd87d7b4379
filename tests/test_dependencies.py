"""Test functional dependency discovery against a brute-force search over all column sets."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.brute_force import dependencies, violations
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_rows, rows_of
from tests.tables import create_df
from viewmart.cli import main
from viewmart.model import DIM_DEVICE, EXPORTS, Table
from viewmart.quality import dependencies as discovery
from viewmart.quality import queries, sql
from viewmart.quality.dependencies import find_dependencies


def brute_force_dependencies(
    folder: str, table: Table, tolerance_pct: int = 1
) -> list[tuple]:
    lines = fetch_rows(folder, f"SELECT * EXCLUDE line_id FROM {EXPORTS[table].name}")
    return dependencies(list(table.columns), lines, tolerance_pct)


def test_export_dependencies_match_brute_force(spark, tiny_folder):
    expected = [
        (raw.name, *row)
        for table, raw in EXPORTS.items()
        for row in brute_force_dependencies(tiny_folder, table)
    ]
    assert_same_rows(
        rows_of(queries.discover_dependencies(spark, tiny_folder)), expected
    )


def test_dirty_and_empty_exports_match_sql(spark, rough_folder, empty_folder):
    for folder in (rough_folder, empty_folder):
        assert_matches_sql(
            queries.discover_dependencies(spark, folder),
            sql.MINIMAL_DEPENDENCIES_SQL,
            folder,
        )


@pytest.mark.parametrize("batch_rows", [4, 10_000])
def test_counts_are_exact_for_any_batch_size_and_removing_violations_repairs_table(
    cluster_like, batch_rows
):
    rng = random.Random(0)
    names = ["city", "land", "flag", "parity", "rare"]
    rows = {}
    for line_id in range(0, 1800, 3):
        city = rng.choice([None, *[0] * 30, *range(60)])
        flag = rng.choice([None, 0, 1])
        country = (
            [None, "", "é", "É", "é", "é "][(city or 0) % 6]
            if line_id % 300
            else "stray"
        )
        rows[line_id] = (
            city,
            country,
            flag,
            ((city or 0) + (flag or 0)) % 2,
            None if line_id > 12 else line_id,
        )
    schema = "line_id bigint, city bigint, land string, flag int, parity int, rare int"
    cluster_like.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        result = find_dependencies(
            create_df(
                cluster_like, schema, [(line_id, *row) for line_id, row in rows.items()]
            )
        )
    finally:
        cluster_like.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = dependencies(names, list(rows.values()))
    violating_ids = defaultdict(set)
    assert_same_rows(rows_of(result.dependencies), expected)
    assert {("", "rare", 5), ("city", "land", 6), ("city,flag", "parity", 0)} <= set(
        expected
    )

    for determinant, dependent, line_id in rows_of(result.violating_lines):
        violating_ids[determinant, dependent].add(line_id)
    for determinant, dependent, count in expected:
        valid_rows = [
            row
            for line_id, row in rows.items()
            if line_id not in violating_ids[determinant, dependent]
        ]
        determinant_indices = [
            names.index(name) for name in determinant.split(",") if name
        ]
        assert (
            len(valid_rows) == len(rows) - count
            and violations(valid_rows, determinant_indices, names.index(dependent)) == 0
        )


def test_replicates_only_chunk_boundary_rows_per_candidate_and_breaks_ties_by_line_id(
    spark, monkeypatch
):
    captured_dfs = []
    by_candidate = discovery._by_candidate
    monkeypatch.setattr(
        discovery,
        "_by_candidate",
        lambda *args: captured_dfs.append(by_candidate(*args)) or captured_dfs[-1],
    )
    trait_exprs = (
        f"pmod(hash(id div 2, {seed}), 9) + int(id % 400 = 1) AS trait_{seed}"
        for seed in range(3)
    )
    result = find_dependencies(
        spark.range(40_000).selectExpr(
            "id AS line_id", "id div 2 AS account", *trait_exprs
        )
    )
    assert sorted(rows_of(result.dependencies)) == [
        ("account", f"trait_{seed}", 100) for seed in range(3)
    ]
    assert Counter(
        line_id for *_, line_id in rows_of(result.violating_lines)
    ) == dict.fromkeys(range(1, 40_000, 400), 3)
    assert sum(df.count() for df in captured_dfs) < 400


def test_prunes_candidate_columns_before_shuffle(spark, monkeypatch):
    captured_dfs, by_lead = [], discovery._by_lead
    monkeypatch.setattr(
        discovery,
        "_by_lead",
        lambda *args: captured_dfs.append(by_lead(*args)) or captured_dfs[-1],
    )
    trait_exprs = (
        f"pmod(hash(id div 2, {seed}), 5) AS trait_{seed}" for seed in range(4)
    )
    result = find_dependencies(
        spark.range(20_000).selectExpr(
            "id AS line_id", "id div 2 AS account", *trait_exprs
        )
    )
    assert sorted(rows_of(result.dependencies)) == [
        ("account", f"trait_{seed}", 0) for seed in range(4)
    ]
    assert max(df.count() for df in captured_dfs) == 20_000


@pytest.mark.parametrize("names", [["day"], ["day", "shift", "blank"]])
def test_evaluates_nulls_and_duplicates_globally_when_chunks_look_constant(
    cluster_like, names
):
    exprs = {
        "day": "nullif(id div 100, 0)",
        "shift": "id div 200 + int(id = 399)",
        "blank": "string(NULL)",
    }
    columns = (f"{exprs[name]} AS {name}" for name in names)
    lines_df = cluster_like.range(400, numPartitions=4).selectExpr(
        "id AS line_id", *columns
    )
    expected = dependencies(names, rows_of(lines_df.select(names)))
    result = find_dependencies(lines_df)
    assert sorted(rows_of(result.dependencies)) == sorted(expected)
    assert rows_of(result.violating_lines) == [("day", "shift", 399)] * (
        "shift" in names
    )


def outvoted(
    rows: list[tuple], determinant_indices: list[int], dependent_index: int
) -> set[int]:
    """Return the IDs (first column) of rows that differ from their group's mode. The earliest value wins a tie."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[0]):
        groups[tuple(row[index] for index in determinant_indices)].append(row)
    modes = {
        key: Counter(row[dependent_index] for row in group).most_common(1)[0][0]
        for key, group in groups.items()
    }
    return {
        row[0]
        for key, group in groups.items()
        for row in group
        if row[dependent_index] != modes[key]
    }


def test_reports_violations_without_rescanning_or_reshuffling_input(spark, tmp_path):
    trait_exprs = (
        f"pmod(hash(id div 2, {seed}), 9) + int(id % 400 = 1) AS trait_{seed}"
        for seed in range(3)
    )
    spark.range(40_000).selectExpr(
        "id AS line_id", "id div 2 AS account", *trait_exprs
    ).write.parquet(f"{tmp_path}/lines")
    lines_df = spark.read.parquet(f"{tmp_path}/lines")
    violations_df = find_dependencies(lines_df).violating_lines
    assert violations_df.count() == 300 and not set(violations_df.inputFiles()) & set(
        lines_df.inputFiles()
    )


@pytest.mark.parametrize("tolerance_pct, is_listed_again", [(4, False), (45, True)])
def test_reports_violations_with_nulls_duplicates_and_skew_regardless_of_chunk_overflow(
    cluster_like, monkeypatch, tolerance_pct, is_listed_again
):
    captured_dfs = []
    original_inside = discovery._inside
    monkeypatch.setattr(
        discovery,
        "_inside",
        lambda *args: captured_dfs.append(original_inside(*args)) or captured_dfs[-1],
    )
    rng = random.Random(0)
    names = ["line_id", "account", "a", "b", "c", "d"]
    rows = []
    for line_id in rng.sample(range(-3000, 3000), 3000):
        account = rng.choice([None, *[0] * 25, *range(100)])
        noise_mask = (rng.random() < tolerance_pct / 125 for _ in range(4))
        attributes = [
            rng.choice([None, "", " "]) if is_noise else f"{(account or 0) % 5}"
            for is_noise in noise_mask
        ]
        rows.append(
            (line_id, *rows[-1][1:])
            if rows and line_id % 50 == 0
            else (line_id, account, *attributes)
        )
    schema = "line_id int, account int, a string, b string, c string, d string"
    result = find_dependencies(create_df(cluster_like, schema, rows), tolerance_pct)
    expected = dependencies(names[1:], [row[1:] for row in rows], tolerance_pct)
    assert_same_rows(rows_of(result.dependencies), expected)
    expected_violations = [
        (determinant, dependent, line_id)
        for determinant, dependent, _ in expected
        for line_id in outvoted(
            rows, list(map(names.index, determinant.split(","))), names.index(dependent)
        )
    ]
    assert expected_violations and sorted(rows_of(result.violating_lines)) == sorted(
        expected_violations
    )
    assert (sum(df.count() for df in captured_dfs) > 1000) == is_listed_again


def test_cli_writes_dependencies_and_violating_lines(spark, rough_folder, tmp_path):
    path_args = ["--input", rough_folder, "--output", str(tmp_path)]
    main(["dependencies", *path_args, "--only", "raw_device", "--tolerance-pct", "30"])
    expected = [
        ("raw_device", *row)
        for row in brute_force_dependencies(rough_folder, DIM_DEVICE, 30)
    ]
    assert_same_rows(rows_of(pq.read_table(tmp_path / "dependencies")), expected)
    violation_counts = Counter(
        row[:3] for row in rows_of(pq.read_table(tmp_path / "violating_lines"))
    )
    assert violation_counts and violation_counts == Counter(
        {row[:3]: row[3] for row in expected}
    )
