"""Command-line interface: ``python -m viewmart <command> --help``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from viewmart.live import forms, playback, sessions, totals
from viewmart.model import (
    DIM_DEVICE,
    DIM_TITLE,
    DIM_USER,
    EXPORTS,
    FACT_VIEW,
    STAR_TABLES,
    SUBMISSIONS,
    WATCH_PROGRESS,
)
from viewmart.plans import append, history, load, named, publish, script, summary
from viewmart.plans.playback import append_playback
from viewmart.plans.reconcile import reconcile_stars
from viewmart.plans.repair import repair_star
from viewmart.quality.dependencies import discover_dependencies
from viewmart.reports.dashboard import get_headline_kpis
from viewmart.reports.listings import table_row_counts
from viewmart.reports.standard import REPORTS
from viewmart.session import build_session
from viewmart.sources.results import FORMATS, write_result
from viewmart.sources.store import StarStore, StoreError, open_star
from viewmart.sources.tables import (
    SchemaError,
    read_export,
    read_table_stream,
    read_table,
)
from viewmart.sources.text_export import TEXT_FORMATS

_QUERY_PACKAGES = (
    "reports",
    "quality",
    "ingest",
    "sampling",
    "plans",
    "audience",
    "models",
    "live",
)
_INSERTABLE_TABLES = {
    table.name: table for table in (DIM_USER, DIM_TITLE, DIM_DEVICE, FACT_VIEW)
}
_EXPORT_TABLES = {table.name: table for table in EXPORTS.values()}
_LIVE_TABLES = {
    "dashboard_totals": totals.DashboardTotals,
    "hourly_audience": playback.HourlyAudience,
    "trending_titles": playback.TrendingTitles,
    "continue_watching": playback.ContinueWatching,
    "viewing_sessions": sessions.ViewingSessions,
    "reject_monitor": forms.RejectMonitor,
}
_PREVIEW_ROWS = 50
_USER_ERRORS = (
    SchemaError,
    StoreError,
    script.ScriptError,
    named.ParameterError,
    FileExistsError,
    FileNotFoundError,
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"viewmart.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def create(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create the five empty star schema tables, replacing any existing ones."""
    store = StarStore(spark, args.star)
    load.create_star(store)
    return load.describe_star(store)


def adopt(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy five existing Parquet tables into a star schema that supports appends."""
    source = open_star(spark, args.input)
    store = StarStore(spark, args.star)
    store.replace({table: source.table(table) for table in STAR_TABLES})
    return table_row_counts(store.open())


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the star schema's small appended batches and list the obsolete folders."""
    store = StarStore(spark, args.star)
    store.compact()
    _warn_replaced_folders(store)


def _warn_replaced_folders(store: StarStore) -> None:
    if folders := store.replaced_folders():
        print(
            "Until these folders are removed, tools that read the raw files count their rows too:",
            file=sys.stderr,
        )
        print(*folders, sep="\n")


def load_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite the star schema with the valid rows of a bulk export and list the obsolete folders."""
    store = StarStore(spark, args.star)
    if args.format in TEXT_FORMATS:
        report = load.load_text_export(store, args.input, args.format)
    else:
        export = read_export(spark, args.input)
        load.load_star(store, export)
        report = load.build_load_report(store, export)
    _warn_replaced_folders(store)
    return report


def insert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append one table of a bulk export, assigning new ids or keeping the source ids."""
    table = _INSERTABLE_TABLES[args.table]
    export_df = read_table(spark, args.input, EXPORTS[table])
    result = load.load_table(
        StarStore(spark, args.star), table, export_df, args.keep_ids
    )
    print(f"loaded {result.loaded}, rejected {result.rejected}")


def retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Revalidate quarantined forms and append those whose user, title and device now exist."""
    result = append.retry_rejected(StarStore(spark, args.star))
    print(f"recovered {result.accepted}, still rejected {result.rejected}")


def reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare two star schemas and write all missing or mismatched rows."""
    return reconcile_stars(spark, args.left, args.right, args.output).summary


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the stored star schema to match the one in the input folder, appending if it only lacks newer rows."""
    store = StarStore(spark, args.star)
    result = repair_star(store, args.input)
    print(result.action)
    for name, drift in result.drift.items():
        print(
            f"{name}: {drift.missing} missing, {drift.surplus} surplus, {drift.changed} changed"
        )
    _warn_replaced_folders(store)


def dependencies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Discover functional dependencies in a bulk export and write them along with the violating rows."""
    tables = {
        name: read_table(spark, args.input, _EXPORT_TABLES[name]) for name in args.only
    }
    dependencies_df = discover_dependencies(
        tables, f"{args.output}/violating_lines", args.tolerance_pct
    )
    return write_result(dependencies_df, f"{args.output}/dependencies")


def append_forms(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append submitted forms, skipping those already processed."""
    store = StarStore(spark, args.star)
    submissions = read_table(spark, args.input, SUBMISSIONS)
    for result in (
        append.backfill(store, submissions)
        if args.by_month
        else [append.append_views(store, submissions)]
    ):
        print(result)
    if args.dashboard:
        publish.refresh_dashboard(store, args.dashboard)


def append_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append playback reports as views, skipping those already processed."""
    print(
        append_playback(
            StarStore(spark, args.star), read_table(spark, args.input, WATCH_PROGRESS)
        )
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a bulk export into the star schema with new ids, skipping it if already merged."""
    print(
        history.backfill_history(
            StarStore(spark, args.star), read_export(spark, args.input)
        )
    )


def reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the standard reports, each to its own folder."""
    star = publish.with_shared_totals(open_star(spark, args.star))
    return publish.build_result_index(
        publish.publish_reports(star, args.output, args.only, args.format), "report"
    )


def dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the dashboard snapshot."""
    publish.publish_dashboard(
        publish.with_shared_totals(open_star(spark, args.star)), args.output
    )
    return get_headline_kpis(publish.read_dashboard(spark, args.output))


def rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a bulk export, then publish the reports and the dashboard from it."""
    published = publish.rebuild_and_publish(read_export(spark, args.input), args.output)
    _warn_replaced_folders(StarStore(spark, f"{args.output}/star"))
    return publish.build_result_index(published, "report")


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL script against the star schema and write each query's result."""
    sql_text = args.script.read_text(encoding="utf-8-sig")
    results = script.run_sql_script(
        open_star(spark, args.star), sql_text, args.output, args.format
    )
    return publish.build_result_index(results, "query")


def summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the stored totals per title and month."""
    summary.TitleMonthTotals(spark, args.output).merge(open_star(spark, args.star))


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream submitted forms into the star schema and keep the dashboard up to date."""
    stream_df = read_table_stream(spark, args.input, SUBMISSIONS, args.files_per_batch)
    store = StarStore(spark, args.star)
    forms.ingest_stream(
        stream_df, store, f"{args.output}/checkpoint", args.output, every=args.every
    ).awaitTermination()


def follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a live table up to date from its source stream."""
    live_table = _LIVE_TABLES[args.name](
        spark, f"{args.output}/{args.name}", open_star(spark, args.star)
    )
    live_table.follow(args.input, args.every, args.files_per_batch).awaitTermination()
    return live_table.read()


def run_named(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one report, listing or sample with custom parameters and write its result."""
    params = {
        name: value
        for name in named.PARAMETERS
        if (value := getattr(args, name)) is not None
    }
    return named.run_named_query(
        open_star(spark, args.star), args.name, args.output, args.format, **params
    )


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on the tables in a folder, and preview or write its result."""
    result = available_queries()[args.name](spark, args.input)
    return (
        write_result(result, f"{args.output}/{args.name}", args.format)
        if args.output
        else result
    )


def build_parser() -> argparse.ArgumentParser:
    path_help = {
        "input": "folder with the input tables",
        "star": "the star's folder",
        "output": "folder to write into",
    }
    path_help |= {"left": "one star's folder", "right": "the other star's folder"}
    parser = argparse.ArgumentParser(
        prog="viewmart", description="Viewing analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default whatever spark-submit or Spark's settings name",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *required_paths: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in required_paths:
            subparser.add_argument(f"--{option}", required=True, help=path_help[option])
        return subparser

    add_command("create", create, "star")
    add_command("adopt", adopt, "input", "star")
    add_command("compact", compact, "star")
    load_parser = add_command("load", load_export, "input", "star")
    load_parser.add_argument(
        "--format",
        choices=("parquet", *TEXT_FORMATS),
        default="parquet",
        help="the export's format",
    )
    insert_parser = add_command("insert", insert, "input", "star")
    insert_parser.add_argument("table", choices=_INSERTABLE_TABLES)
    insert_parser.add_argument(
        "--keep-ids",
        action="store_true",
        help="keep the lines' own ids, and refuse those in use",
    )
    add_command("retry", retry, "star")
    add_command("reconcile", reconcile, "left", "right", "output")
    add_command("repair", repair, "input", "star")
    deps_parser = add_command("dependencies", dependencies, "input", "output")
    deps_parser.add_argument(
        "--only",
        nargs="+",
        choices=_EXPORT_TABLES,
        default=list(_EXPORT_TABLES),
        metavar="TABLE",
    )
    deps_parser.add_argument(
        "--tolerance-pct",
        type=int,
        default=1,
        help="percent of lines that may break one",
    )
    append_parser = add_command("append", append_forms, "input", "star")
    append_parser.add_argument(
        "--by-month", action="store_true", help="commit one batch per calendar month"
    )
    append_parser.add_argument(
        "--dashboard", help="afterwards, refresh the snapshot in this folder"
    )
    add_command("playback", append_reports, "input", "star")
    add_command("backfill", backfill, "input", "star")
    reports_parser = add_command("reports", reports, "star", "output")
    reports_parser.add_argument(
        "--only", nargs="+", choices=REPORTS, default=list(REPORTS), metavar="REPORT"
    )
    add_command("dashboard", dashboard, "star", "output")
    add_command("rebuild", rebuild, "input", "output")
    sql_parser = add_command("sql", sql, "star", "output")
    sql_parser.add_argument("script", type=Path)
    add_command("summarize", summarize, "star", "output")
    ingest_parser = add_command("ingest", ingest, "input", "star", "output")
    follow_parser = add_command("follow", follow, "input", "star", "output")
    follow_parser.add_argument("name", choices=_LIVE_TABLES)
    run_parser = add_command("run", run_named, "star", "output")
    run_parser.add_argument("name", choices=named.NAMED_QUERIES, metavar="name")
    for param_name, param_type in named.PARAMETERS.items():
        run_parser.add_argument(f"--{param_name.replace('_', '-')}", type=param_type)
    run_parser.epilog = "queries and their parameters:\n" + "\n".join(
        f"  {name:26}{', '.join(named.get_query_parameters(name))}"
        for name in named.NAMED_QUERIES
    )
    query_parser = add_command("query", query, "input")
    query_parser.add_argument("name", choices=available_queries(), metavar="name")
    query_parser.add_argument("--output", help=path_help["output"])
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name:26}{function.__doc__.splitlines()[0]}"
        for name, function in available_queries().items()
    )

    for subparser in (reports_parser, sql_parser, run_parser, query_parser):
        subparser.add_argument("--format", choices=FORMATS, default="parquet")
    for subparser in (ingest_parser, follow_parser):
        subparser.add_argument(
            "--every",
            help='keep running with this trigger interval, such as "1 minute"',
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="most input files per micro-batch"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    try:
        result = args.run(build_session(args.master), args)
    except _USER_ERRORS as error:
        raise SystemExit(f"viewmart: {error}") from error
    if result is not None:
        result.show(_PREVIEW_ROWS, truncate=60)
