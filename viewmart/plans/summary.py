"""Totals per title and month, updated incrementally from new views."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from viewmart.functions.expressions import named_columns
from viewmart.functions.measures import MEASURES, sum_expressions
from viewmart.model import Table
from viewmart.sources import files
from viewmart.sources.tables import empty_table, table_path
from viewmart.star import Star

TITLE_MONTH_TOTALS = Table(
    "title_month_totals",
    {
        "title_id": "bigint",
        "year": "int",
        "month": "int",
        **dict.fromkeys(MEASURES, "bigint"),
    },
)
_KEYS = ("title_id", "year", "month")


class TitleMonthTotals:
    """A plain Parquet table partitioned by year and month. A merge overwrites only the affected partitions.

    Merged partitions are staged and recorded in the journal before they replace the live ones. A merge that fails
    before the journal entry leaves the table unchanged, and one that fails after it is completed by the next call.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = table_path(folder, TITLE_MONTH_TOTALS)
        self._staged_path = f"{folder}/_staged"
        self._journal = files.Journal(spark, folder)

    def read(self) -> DataFrame:
        if not files.exists(self._spark, self._path):
            return empty_table(self._spark, TITLE_MONTH_TOTALS)
        return (
            self._spark.read.schema(TITLE_MONTH_TOTALS.ddl)
            .parquet(self._path)
            .select(*TITLE_MONTH_TOTALS.columns)
        )

    def merge(self, star: Star) -> None:
        """Merge the views whose id is above the high-water mark of previous merges.

        Ids increase in arrival order, so late-arriving views are included. The star may hold one increment or the
        full history, because the id filter is pushed down to the scan.
        """
        if (high_water_mark := self._finish_staged_merge()) is not None:
            star = star.with_views(
                star.fact_view.filter(f"view_id > {high_water_mark}")
            )
        daily_max_ids = star.fact_view.groupBy("date_id").agg(
            *named_columns(last_view="max(view_id)")
        )
        monthly_max_ids = (
            daily_max_ids.join(star.dim_date, "date_id", "left")
            .groupBy("year", "month")
            .max("last_view")
            .collect()
        )
        if not monthly_max_ids:
            return
        partition_filters = [
            f"year = {year} AND month = {month}"
            for year, month, _ in monthly_max_ids
            if year is not None
        ]
        merged = (
            self.read()
            .filter(" OR ".join(partition_filters) or "false")
            .unionByName(star.summarize(*_KEYS))
        )
        merged.groupBy(*_KEYS).agg(
            *named_columns(**sum_expressions(*MEASURES))
        ).write.mode("overwrite").parquet(self._staged_path)
        self._journal.record(
            {
                "merged_through": max(max_id for _, _, max_id in monthly_max_ids),
                "staged": True,
            }
        )
        self._finish_staged_merge()

    def _finish_staged_merge(self) -> int | None:
        """Commit any staged partitions to the table and return the highest merged view id."""
        checkpoint = self._journal.latest()
        if checkpoint is None:
            return None
        if checkpoint["staged"]:
            staged = self._spark.read.schema(TITLE_MONTH_TOTALS.ddl).parquet(
                self._staged_path
            )
            writer = staged.hint("rebalance", "year", "month").write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self._path, mode="overwrite", partitionBy=["year", "month"])
            self._journal.record({**checkpoint, "staged": False})
        return checkpoint["merged_through"]


def split_into_increments(star: Star, num_increments: int) -> list[Star]:
    """Split the views into ``num_increments`` consecutive view id ranges, to process a backlog incrementally."""
    min_id, max_id = star.fact_view.selectExpr(
        "coalesce(min(view_id), 0)", "coalesce(max(view_id), 0)"
    ).first()
    boundaries = [
        min_id + (max_id + 1 - min_id) * step // num_increments
        for step in range(num_increments + 1)
    ]
    predicates = (
        f"view_id BETWEEN {start} AND {end - 1}" for start, end in pairwise(boundaries)
    )
    return [
        star.with_views(star.fact_view.filter(predicate)) for predicate in predicates
    ]
