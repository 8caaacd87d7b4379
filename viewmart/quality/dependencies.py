"""Discover approximate functional dependencies (Huhtala et al., "TANE", 1999) and the rows that violate them.

A dependency's violation count is the minimum number of rows to remove so that rows that agree on its determinant also
agree on its dependent. Per-chunk counts sum to a lower bound however the table is chunked, so a first pass over the
existing partitions prunes most determinants of low-cardinality columns without a shuffle.

A determinant's lead is its highest-cardinality column. The table is sorted once per remaining lead and read in chunks.
Nearly all of a determinant's groups then fall within one chunk, where their violations are counted exactly. The same
pass lists the violating rows of the likeliest dependencies, so only chunks that omitted a needed list are reshuffled.

Lead values on a chunk boundary, which include all frequent values, get only a lower bound. That safely prunes most
candidates. For the rest, only the rows with boundary values are recounted, distributed across many tasks, level by
level from the smallest determinant; a dependency that holds prunes its supersets. The result is exact.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from viewmart.functions.expressions import (
    array_literal,
    literal,
    named_columns,
    concat_matching_names,
    is_in,
)
from viewmart.operators.combine import run_concurrently, union_all
from viewmart.operators.skew import lookup_join, get_shuffle_partitions
from viewmart.quality import dependency_bounds
from viewmart.sources.results import write_result
from viewmart.sources.scratch import materialize, scratch_scope

# Pickle the counting module by value, so that executors need only numpy and Arrow installed.
cloudpickle.register_pickle_by_value(dependency_bounds)

MAX_COLUMNS = 12
_BATCHES_PER_CHUNK = 8
_LINES_PER_STRETCH = 1 << 16
_LEAD_VALUE = ["lead", "code"]


class _Candidate(NamedTuple):
    """A candidate dependency: a bitmask of determinant columns and the index of the dependent column."""

    determinant: int
    dependent: int

    @property
    def lead(self) -> int:
        return self.determinant & -self.determinant

    def implies(self, other: "_Candidate") -> bool:
        return (
            self != other
            and self.dependent == other.dependent
            and not self.determinant & ~other.determinant
        )


_GROUP = [*_Candidate._fields, "equal_on"]


@dataclass(frozen=True)
class DiscoveryResult:
    """Each dependency's ``violations`` count and violating ``line_id`` values, keyed by determinant and dependent."""

    dependencies: DataFrame
    violating_lines: DataFrame


def discover_dependencies(
    tables: Mapping[str, DataFrame], output: str, tolerance_pct: int = 1
) -> DataFrame:
    """Run ``find_dependencies`` on each named table and write the violating rows to the ``output`` folder."""
    spark = next(iter(tables.values())).sparkSession

    def union_with_table_name(dfs: Iterator[DataFrame]) -> DataFrame:
        return union_all(
            df.selectExpr(f"{literal(name)} AS table_name", "*")
            for name, df in zip(tables, dfs)
        )

    with scratch_scope(spark):
        results = run_concurrently(
            spark,
            [partial(find_dependencies, df, tolerance_pct) for df in tables.values()],
        )
        write_result(
            union_with_table_name(result.violating_lines for result in results), output
        )
    return union_with_table_name(result.dependencies for result in results)


def find_dependencies(lines: DataFrame, tolerance_pct: int = 1) -> DiscoveryResult:
    """Find the minimal functional dependencies violated by at most ``tolerance_pct`` percent of the rows.

    All columns except the unique ``line_id`` are considered. A determinant lists its columns alphabetically, and is
    empty for a nearly constant dependent. Comparisons are null-safe, and an empty table has no dependencies. Within a
    determinant group, rows with the most frequent dependent value are valid; ties are broken by lowest ``line_id``.
    """
    names = lines.drop("line_id").columns
    if len(names) > MAX_COLUMNS:
        raise ValueError(
            f"the candidates double with every column, so select at most {MAX_COLUMNS}"
        )
    total, *cardinalities = lines.select(
        F.count("*"), *map(F.approx_count_distinct, names)
    ).first()
    names = [name for _, name in sorted(zip(cardinalities, names), reverse=True)]
    columns = [f"column_{index}" for index in range(len(names))]
    allowed = total * tolerance_pct // 100
    lines = lines.select("line_id", *names).toDF("line_id", *columns)

    minimal_deps, violating_rows = _find_minimal_dependencies(
        lines, columns, total, allowed
    )
    entries = ((*candidate, count) for candidate, count in minimal_deps.items())
    dependencies = lines.sparkSession.range(1).selectExpr(
        _inline_rows_expr(entries, [*_Candidate._fields, "violations"])
    )
    label_cols = named_columns(
        determinant=concat_matching_names(
            {
                name: f"bit_get(determinant, {index}) = 1"
                for index, name in enumerate(names)
            }
        ),
        dependent=f"{array_literal(names)}[int(dependent)]",
    )
    return DiscoveryResult(
        dependencies.select(*label_cols, "violations"),
        violating_rows.select(*label_cols, "line_id"),
    )


def _find_minimal_dependencies(
    lines: DataFrame, columns: list[str], total: int, allowed: int
) -> tuple[dict[_Candidate, int], DataFrame]:
    """Return the violation count and violating rows of each minimal dependency with at most ``allowed`` violations."""
    candidates = _prune_candidates(lines, columns, allowed) if total else []
    # The empty determinant is counted along with the first column.
    leads = {1, *(candidate.lead or 1 for candidate in candidates)}
    chunks = materialize(_compute_chunk_stats(lines, columns, leads, total, allowed))
    count_exprs = (
        "violations",
        "if(is_settled, violations, 0)",
        "if(is_unlisted, violations, 0)",
    )
    lower_bounds, interior_counts, unlisted_counts = _sum_by_candidate(
        chunks.selectExpr("inline(counts)"), *count_exprs
    )
    remaining, minimal_deps, violating_groups = (
        [candidate for candidate in candidates if lower_bounds[candidate] <= allowed],
        {},
        [],
    )
    # Materialize separately, so that joins are planned on the size of these few values rather than all the chunk stats.
    boundary_values = materialize(
        chunks.selectExpr("lead", "explode(cut_codes) AS code").distinct()
    )
    copies = _by_lead(lines, columns, (candidate.lead for candidate in remaining))
    boundary_rows = materialize(
        lookup_join(
            copies, boundary_values, _LEAD_VALUE, "left_semi", spread_by="line_id"
        )
    )
    while level := [
        candidate
        for candidate in remaining
        if not any(other.implies(candidate) for other in remaining)
    ]:
        violating_groups.append(
            materialize(
                _find_violating_groups(_by_candidate(boundary_rows, columns, level))
            )
        )
        exact_counts = (
            interior_counts + _sum_by_candidate(violating_groups[-1], "violations")[0]
        )
        minimal_deps |= {
            candidate: exact_counts[candidate]
            for candidate in level
            if exact_counts[candidate] <= allowed
        }
        remaining = [
            other
            for other in remaining
            if other not in level
            and not any(dep.implies(other) for dep in minimal_deps)
        ]

    violation_dfs = [_by_candidate(boundary_rows, columns, []).limit(0)]
    if boundary_deps := [
        candidate
        for candidate, count in minimal_deps.items()
        if count > interior_counts[candidate]
    ]:
        violation_dfs.append(
            _find_violating_rows(
                _by_candidate(boundary_rows, columns, boundary_deps),
                union_all(violating_groups),
            )
        )
    if interior_deps := [
        candidate for candidate in minimal_deps if interior_counts[candidate]
    ]:
        has_unlisted = f"exists(counts, own -> own.is_unlisted AND {_candidate_filter_expr('own', interior_deps)})"
        violation_dfs.append(
            _extract_chunk_violations(
                chunks.where(f"NOT {has_unlisted}"), interior_deps
            )
        )
        rescan_leads = {
            candidate.lead for candidate in interior_deps if unlisted_counts[candidate]
        }
        if rescan_deps := [
            candidate for candidate in interior_deps if candidate.lead in rescan_leads
        ]:
            interior_rows = _inside(
                _by_lead(lines, columns, rescan_leads),
                chunks.where(has_unlisted),
                total,
            )
            violation_dfs.append(
                _find_bucket_violations(interior_rows, columns, rescan_deps)
            )
    return minimal_deps, union_all(
        df.select(*_Candidate._fields, "line_id") for df in violation_dfs
    )


def _prune_candidates(
    lines: DataFrame, columns: list[str], allowed: int
) -> list[_Candidate]:
    """Return the candidates whose lower bound, computed without shuffling the rows, is at most ``allowed``.

    A candidate has at least as many violations as the widest determinant with the same lead and dependent.
    """
    chunk_bounds = _map_chunks(
        lines.select(columns),
        dependency_bounds.count_widest,
        dependency_bounds.WIDEST_SCHEMA,
    )
    lower_bounds = {
        (widest.lead, widest.dependent): count
        for widest, count in _sum_by_candidate(chunk_bounds, "violations")[0].items()
    }
    masks = range(1 << len(columns))
    indices = range(len(columns))
    candidates = (
        _Candidate(mask, index)
        for mask in masks
        for index in indices
        if not mask >> index & 1
    )
    return [
        candidate
        for candidate in candidates
        if lower_bounds.get((candidate.lead, candidate.dependent), 0) <= allowed
    ]


def _compute_chunk_stats(
    lines: DataFrame, columns: list[str], leads: Iterable[int], total: int, allowed: int
) -> DataFrame:
    """Compute ``counts``, boundary hashes (``cut_codes``) and violating rows (``outvoted``) per chunk and lead.

    A secondary sort on the next column tightens the lower bounds.
    """
    # Hashes do not compress, so compute them on both sides of the shuffle instead of shuffling them.
    lead_hash, next_hash = (
        F.expr(_lead_code_expr(lead, columns)) for lead in ("lead", "2 * lead")
    )
    copies = _by_lead(lines, columns, leads).drop("code")
    partitioned = copies.repartitionByRange(
        get_shuffle_partitions(lines), "lead", lead_hash, next_hash, "line_id"
    )
    chunks = partitioned.select("lead", lead_hash.alias("code"), "line_id", *columns)
    count_fn = partial(dependency_bounds.count_chunk, total=total, allowed=allowed)
    schema = dependency_bounds.build_chunk_schema(
        to_arrow_type(lines.schema["line_id"].dataType)
    )
    return _map_chunks(
        chunks.sortWithinPartitions("lead", "code", next_hash), count_fn, schema
    )


def _map_chunks(
    lines: DataFrame, count: Callable[[pa.Table], pa.RecordBatch], schema: pa.Schema
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            yield count(pa.Table.from_batches(chunk))

    return lines.mapInArrow(process_partition, from_arrow_schema(schema))


def _by_lead(lines: DataFrame, columns: list[str], leads: Iterable[int]) -> DataFrame:
    """Replicate each row once per distinct ``lead``, adding the hash of the lead column's value as ``code``."""
    copies = lines.selectExpr(
        "*", f"explode(CAST({array_literal(sorted(set(leads)))} AS ARRAY<INT>)) AS lead"
    )
    return copies.selectExpr("*", f"{_lead_code_expr('lead', columns)} AS code")


def _lead_code_expr(lead: str, columns: list[str]) -> str:
    cases = " ".join(
        f"WHEN {1 << index} THEN xxhash64({name})" for index, name in enumerate(columns)
    )
    return f"CASE {lead} {cases} ELSE 0L END"


def _sum_by_candidate(counts: DataFrame, *exprs: str) -> list[Counter[_Candidate]]:
    rows = (
        counts.groupBy(*_Candidate._fields)
        .agg(*(F.sum(F.expr(expr)) for expr in exprs))
        .collect()
    )
    return [
        Counter({_Candidate(*row[:2]): row[2 + index] for row in rows})
        for index in range(len(exprs))
    ]


def _inline_rows_expr(entries: Iterable[tuple[int, ...]], names: Sequence[str]) -> str:
    rows = ", ".join(f"struct{tuple(entry)}" for entry in entries)
    return f"inline(CAST(array({rows}) AS ARRAY<STRUCT<{', '.join(f'{name}: BIGINT' for name in names)}>>))"


def _candidate_filter_expr(struct_name: str, candidates: Iterable[_Candidate]) -> str:
    """Build a SQL predicate that tests whether the struct's determinant and dependent match any candidate."""
    pairs = (f"{determinant},{dependent}" for determinant, dependent in candidates)
    return is_in(
        f"concat({struct_name}.determinant, ',', {struct_name}.dependent)", pairs
    )


def _by_candidate(
    lines: DataFrame, columns: list[str], candidates: Sequence[_Candidate]
) -> DataFrame:
    """Replicate each row per candidate of its lead, with the grouping key ``equal_on`` and the dependent ``value``."""
    key_fields = ", ".join(
        f"if(bit_get(determinant, {index}) = 1, {name}, NULL) AS {name}"
        for index, name in enumerate(columns)
    )
    cases = " ".join(
        f"WHEN {index} THEN CAST({name} AS STRING)"
        for index, name in enumerate(columns)
    )
    # Repartition first: input splits are sized for the original rows, not for the exploded output.
    partitioned = lines.repartition(get_shuffle_partitions(lines), "line_id")
    copies = partitioned.selectExpr(
        "*", _inline_rows_expr(candidates, _Candidate._fields)
    ).where("lead = determinant & -determinant")
    key_value_cols = named_columns(
        equal_on=f"struct({key_fields})", value=f"CASE dependent {cases} END"
    )
    return copies.select("line_id", *_Candidate._fields, *key_value_cols)


def _find_violating_groups(members: DataFrame) -> DataFrame:
    value_counts = members.groupBy(*_GROUP, "value").count()
    return (
        value_counts.groupBy(*_GROUP)
        .agg(*named_columns(violations="sum(count) - max(count)"))
        .where("violations > 0")
    )


def _find_violating_rows(members: DataFrame, violating_groups: DataFrame) -> DataFrame:
    """Return the rows of the violating groups whose dependent value differs from their group's mode."""
    members = materialize(
        lookup_join(
            members,
            violating_groups.select(_GROUP),
            _GROUP,
            "left_semi",
            spread_by="line_id",
        )
    )
    value_counts = members.groupBy(*_GROUP, "value").agg(
        *named_columns(votes="count(*)", first_line="min(line_id)")
    )
    modes = materialize(
        value_counts.groupBy(*_GROUP).agg(
            *named_columns(winner="min_by(value, (-votes, first_line))")
        )
    )
    return lookup_join(members, modes, _GROUP, spread_by="line_id").where(
        "NOT value <=> winner"
    )


def _extract_chunk_violations(
    chunks: DataFrame, candidates: list[_Candidate]
) -> DataFrame:
    """Extract the violating rows that the chunk stats already list for the candidates."""
    matching = chunks.selectExpr(
        f"inline(filter(outvoted, own -> {_candidate_filter_expr('own', candidates)}))"
    )
    return matching.selectExpr(*_Candidate._fields, "explode(line_ids) AS line_id")


def _inside(copies: DataFrame, chunks: DataFrame, total: int) -> DataFrame:
    """Return the rows whose hash is strictly between a chunk's boundary hashes, with the lower one as ``bucket``."""
    # Split the hash space into equal-width bins to turn the range join into an equi-join. Each chunk spans few bins.
    bin_expr = (
        f"shiftright({{}}, {63 - (total // _LINES_PER_STRETCH).bit_length()})".format
    )
    covered_bins = f"explode(sequence({bin_expr('cut_codes[0]')}, {bin_expr('array_max(cut_codes)')}))"
    chunk_ranges = chunks.select(
        "lead",
        *named_columns(
            bucket="cut_codes[0]",
            last_code="array_max(cut_codes)",
            stretch=covered_bins,
        ),
    )
    copies = copies.selectExpr("*", f"{bin_expr('code')} AS stretch")
    joined = lookup_join(
        copies, materialize(chunk_ranges), ["lead", "stretch"], spread_by="line_id"
    )
    return joined.where("code > bucket AND code < last_code")


def _find_bucket_violations(
    lines: DataFrame, columns: list[str], candidates: list[_Candidate]
) -> DataFrame:
    """Like ``_find_violating_rows``, for buckets that fit in a chunk and contain all rows of their lead values."""
    candidates_by_lead = {
        candidate.lead: [
            tuple(other) for other in candidates if other.lead == candidate.lead
        ]
        for candidate in candidates
    }

    def find_violations(bucket: pa.Table) -> pa.Table:
        return dependency_bounds.list_violating_rows(
            bucket.select(["line_id", *columns]),
            candidates_by_lead[bucket["lead"][0].as_py()],
        )

    schema = f"determinant bigint, dependent bigint, line_id {lines.schema['line_id'].dataType.simpleString()}"
    bucketed = lines.select("lead", "bucket", "line_id", *columns)
    return bucketed.groupBy("lead", "bucket").applyInArrow(find_violations, schema)
