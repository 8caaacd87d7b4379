"""Publish the reports and the dashboard snapshot."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewmart.functions.expressions import array_literal, named_columns
from viewmart.model import FACT_VIEW, Table
from viewmart.operators.combine import count_rows, run_concurrently
from viewmart.plans.load import load_star
from viewmart.plans.totals import load_dashboard_star, with_current_totals
from viewmart.reports.dashboard import PANELS, build_dashboard_entries
from viewmart.reports.standard import REPORTS
from viewmart.sources import files
from viewmart.sources.results import write_result
from viewmart.sources.scratch import materialize
from viewmart.sources.store import StarStore
from viewmart.star import Star, key_totals

_SNAPSHOT_PATH = "dashboard/snapshot.json"
_DASHBOARD_ENTRY = Table(
    "entry",
    {"label": "string", "value": "double", "genre": "string", "rating_count": "bigint"},
)


def with_shared_totals(star: Star) -> Star:
    """Return the star schema with its per-key totals materialized for reuse across reports and panels."""
    return star.with_totals(materialize(key_totals(star.fact_view)))


def publish_reports(
    star: Star,
    folder: str,
    names: Sequence[str] = tuple(REPORTS),
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Write each named report to ``<folder>/<name>``, overwriting previous output, and return the stored results."""

    def publish_report(name: str) -> DataFrame:
        return write_result(REPORTS[name](star), f"{folder}/{name}", file_format)

    return dict(
        zip(
            names,
            run_concurrently(
                star.fact_view.sparkSession,
                [partial(publish_report, name) for name in names],
            ),
        )
    )


def build_result_index(results: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return the position, name and row count of each result."""
    position = (
        f"CAST(array_position({array_literal(results)}, table_name) AS INT) AS position"
    )
    return count_rows(results).selectExpr(
        position, f"table_name AS {name_column}", "row_count"
    )


def publish_dashboard(star: Star, folder: str) -> None:
    """Overwrite ``<folder>/dashboard/snapshot.json`` with one JSON line per panel, containing its ordered entries.

    The write is atomic, so the previous snapshot stays readable until the new one is complete.
    """
    entries = build_dashboard_entries(star)
    # Add a placeholder row with a null position for each panel so that empty panels still appear in the snapshot.
    placeholders = entries.sparkSession.sql(
        f"SELECT explode({array_literal(PANELS)}) AS panel"
    )
    collect_expr = f"collect_list(struct(position, struct({', '.join(_DASHBOARD_ENTRY.columns)}) AS entry))"
    sorted_expr = (
        f"array_sort({collect_expr} FILTER (WHERE position IS NOT NULL)).entry"
    )
    panels = (
        entries.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("panel")
        .agg(*named_columns(entries=sorted_expr))
    )
    lines = panels.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).collect()
    files.write_atomic(
        entries.sparkSession,
        f"{folder}/{_SNAPSHOT_PATH}",
        "".join(f"{line}\n" for (line,) in sorted(lines)).encode(),
    )


def read_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Read the dashboard snapshot published in ``folder`` as one row per entry."""
    panels = spark.read.schema(
        f"panel string, entries array<struct<{_DASHBOARD_ENTRY.ddl}>>"
    ).json(f"{folder}/{_SNAPSHOT_PATH}")
    entries = panels.selectExpr("panel", "posexplode(entries) AS (place, entry)")
    return entries.selectExpr("panel", "place + 1 AS position", "entry.*")


def refresh_dashboard(store: StarStore, folder: str) -> None:
    """Refresh the dashboard incrementally, reading only the views appended to the store since the last refresh."""
    publish_dashboard(load_dashboard_star(store), folder)


def rebuild_and_publish(
    export: Mapping[Table, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Load a bulk export into ``<folder>/star``, then publish ``<folder>/reports`` and ``<folder>/dashboard``.

    Returns the stored reports. A rerun overwrites all three outputs, including after an interrupted run.
    """
    spark = export[FACT_VIEW].sparkSession
    store = StarStore(spark, f"{folder}/star")
    load_star(store, export)
    star = with_current_totals(store)
    reports, _ = run_concurrently(
        spark,
        [
            partial(publish_reports, star, f"{folder}/reports"),
            partial(publish_dashboard, star, folder),
        ],
    )
    return reports
