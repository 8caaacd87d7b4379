"""Dry runs of the write jobs. Each reads the tables in a folder, writes to scratch space, and reads the result
back. The input folder is never modified. The CLI runs the same jobs against persistent storage.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from viewmart.model import DIM_TITLE, EXPORTS, FACT_VIEW, SUBMISSIONS, WATCH_PROGRESS
from viewmart.operators.skew import lookup_join
from viewmart.plans import (
    append,
    history,
    load,
    named,
    playback,
    publish,
    script,
    summary,
)
from viewmart.reports.dashboard import genre_views, get_headline_kpis
from viewmart.reports.listings import table_row_counts
from viewmart.sources.scratch import materialize, new_scratch_folder
from viewmart.sources.store import (
    EXPORTED_VIEW,
    REPORTED_VIEW,
    SUBMITTED_VIEW,
    StarStore,
    open_star,
    create_scratch_copy,
)
from viewmart.sources.tables import read_export, read_table

EXAMPLE_SCRIPT = files(__package__).joinpath("example_analysis.sql")


def create_star(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a copy of the star schema to five empty tables and list the stored columns."""
    store = create_scratch_copy(spark, folder)
    load.create_star(store)
    return load.describe_star(store)


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build a star schema from the bulk export and return input, loaded and rejected row counts per table."""
    store = StarStore(spark, new_scratch_folder(spark, "star"))
    export = read_export(spark, folder)
    load.load_star(store, export)
    return load.build_load_report(store, export)


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bulk export and list the quarantined rows with their failed rules."""
    store = StarStore(spark, new_scratch_folder(spark, "star"))
    load.load_star(store, read_export(spark, folder))
    return load.get_quarantined_lines(store)


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the exported titles with new ids and return the title dimension."""
    store = create_scratch_copy(spark, folder, [DIM_TITLE])
    load.load_table(store, DIM_TITLE, read_table(spark, folder, EXPORTS[DIM_TITLE]))
    return store.open().dim_title


def append_views(spark: SparkSession, folder: str) -> DataFrame:
    """Append the submissions as one batch, and return each accepted form's view."""
    store = create_scratch_copy(spark, folder)
    append.append_views(store, read_table(spark, folder, SUBMISSIONS))
    return store.rows_added(SUBMITTED_VIEW, after_batch=0).select(
        "submission_id", *FACT_VIEW.columns
    )


def resume_append(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate recovery from an interrupted monthly backfill and return table row counts before and after.

    The first batch is abandoned after writing its dimensions but before writing its views. The backfill then
    restarts from the stored state, and the first batch is replayed at the end.
    """
    original = open_star(spark, folder)
    submissions = read_table(spark, folder, SUBMISSIONS)
    store = create_scratch_copy(spark, folder)
    if batches := append.split_by_month(submissions):
        append.PendingAppend(store, batches[0]).write_dimensions()
        store = StarStore(spark, store.folder)
        for batch in (*batches, batches[0]):
            append.append_views(store, batch)
    counts_before = table_row_counts(original).toDF("table_name", "rows_before")
    return counts_before.join(
        table_row_counts(store.open()).toDF("table_name", "rows_after"), "table_name"
    )


def compact_star(spark: SparkSession, folder: str) -> DataFrame:
    """Append the submissions in five batches, compact the store, replay the submissions and return all views."""
    store = create_scratch_copy(spark, folder)
    submissions = read_table(spark, folder, SUBMISSIONS)
    for batch in append.split_into_batches(submissions, 5):
        append.append_views(store, batch)
    store.compact()
    store.remove_own_replaced()
    append.append_views(store, submissions)
    star = store.open()
    joined = lookup_join(
        star.fact_view,
        star.dim_date.select("date_id", "full_date"),
        "date_id",
        "left",
        spread_by="view_id",
    )
    return joined.select(
        *("full_date" if name == "date_id" else name for name in FACT_VIEW.columns)
    )


def append_playback(spark: SparkSession, folder: str) -> DataFrame:
    """Append the playback feed and return the view stored for each accepted report."""
    store = create_scratch_copy(spark, folder)
    playback.append_playback(store, read_table(spark, folder, WATCH_PROGRESS))
    return store.rows_added(REPORTED_VIEW, after_batch=0).select(
        "progress_id", *FACT_VIEW.columns
    )


def backfill_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the bulk export into the star schema with new ids and return the view stored for each valid row."""
    store = create_scratch_copy(spark, folder)
    history.backfill_history(store, read_export(spark, folder))
    return store.rows_added(EXPORTED_VIEW, after_batch=0).select(
        "line_id", *FACT_VIEW.columns
    )


def append_and_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily append and refresh, and return the dashboard's headline KPIs before and after."""
    store = create_scratch_copy(spark, folder)
    output = new_scratch_folder(spark, "published")

    def refresh_and_read_kpis(stage: str) -> DataFrame:
        publish.refresh_dashboard(store, output)
        return get_headline_kpis(publish.read_dashboard(spark, output)).selectExpr(
            f"'{stage}' AS stage", "*"
        )

    kpis_before = materialize(refresh_and_read_kpis("before"))
    append.append_views(store, read_table(spark, folder, SUBMISSIONS))
    return kpis_before.unionByName(refresh_and_read_kpis("after"))


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ten standard reports and list them with their stored row counts."""
    star = publish.with_shared_totals(open_star(spark, folder))
    return publish.build_result_index(
        publish.publish_reports(star, new_scratch_folder(spark, "reports")), "report"
    )


def dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard and return the snapshot's entries."""
    output = new_scratch_folder(spark, "published")
    publish.publish_dashboard(
        publish.with_shared_totals(open_star(spark, folder)), output
    )
    return publish.read_dashboard(spark, output)


def rebuild_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Build a star schema from the bulk export, publish all outputs, and return the stored monthly report."""
    return publish.rebuild_and_publish(
        read_export(spark, folder), new_scratch_folder(spark, "rebuilt")
    )["monthly_audience"]


def merge_title_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored totals per title and month in three increments, then replay the last increment."""
    totals = summary.TitleMonthTotals(spark, new_scratch_folder(spark, "summary"))
    increments = summary.split_into_increments(open_star(spark, folder), 3)
    for increment in (*increments, increments[-1]):
        totals.merge(increment)
    return totals.read()


def run_sql_script(spark: SparkSession, folder: str) -> DataFrame:
    """Run the example analyst script and list its results with their stored row counts."""
    sql_text = EXAMPLE_SCRIPT.read_text(encoding="utf-8")
    results = script.run_sql_script(
        open_star(spark, folder), sql_text, new_scratch_folder(spark, "results")
    )
    return publish.build_result_index(results, "query")


def run_named_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run the parameterized ``titles_in_genre`` query for the most viewed genre and return the stored result."""
    star = open_star(spark, folder)
    genre = next((row.genre for row in genre_views(star).take(1)), None)
    return named.run_named_query(
        star, "titles_in_genre", new_scratch_folder(spark, "results"), genre=genre
    )
