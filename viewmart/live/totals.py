"""Dashboard totals maintained incrementally from the stream of appended views."""

from pyspark.sql import DataFrame

from viewmart.functions.dates import DAY_TYPE_LABEL, MONTH_LABEL
from viewmart.functions.measures import COMPLETION_PCT, sum_expressions
from viewmart.live.table import LiveTable, start_stream
from viewmart.model import DIM_DATE, DIM_DEVICE, DIM_TITLE, FACT_VIEW, Table
from viewmart.operators.combine import union_all
from viewmart.sources.incremental import IncrementalTable
from viewmart.sources.scratch import materialize
from viewmart.sources.store import StarStore, is_stored_star
from viewmart.star import key_totals

_ADDITIVE_MEASURES = ("view_count", "total_minutes", "completed_views")


class DashboardTotals(LiveTable):
    """Views, minutes watched and completion rate, overall and by genre, device type, month and day type.

    The measures are additive, so the job needs no state beyond the target table.
    """

    feed = FACT_VIEW
    stored = Table(
        "dashboard_totals",
        {
            "breakdown": "string",
            "label": "string",
            **dict.fromkeys(_ADDITIVE_MEASURES, "bigint"),
        },
    )
    combine = sum_expressions(*_ADDITIVE_MEASURES)

    def follow(
        self,
        source_folder: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ):
        """Start or resume the job. For a ``StarStore``, stream the commit log, as data files may never be committed.

        Each batch is applied once, tracked by batch ID, using the dimensions at processing time. The totals are
        rebuilt from scratch if the star schema is replaced.
        """
        if not is_stored_star(self.spark, source_folder):
            return super().follow(source_folder, interval, files_per_batch)
        store = StarStore(self.spark, source_folder)

        def open_table(edition: str) -> IncrementalTable:
            folder = f"{self.folder}/{self.stored.name}"
            return IncrementalTable(
                self.spark, folder, self.stored, self.combine, series=edition
            )

        def process_commits(commits_df: DataFrame, _batch_id: int) -> None:
            edition = store.state().edition
            self.star, self.table = store.open(), open_table(edition)
            (latest_batch,) = (
                commits_df.filter(f"edition = '{edition}'")
                .selectExpr("coalesce(max(batch), -1)")
                .first()
            )
            if latest_batch > (last_merged := self.table.version()):
                self.table.merge(
                    latest_batch,
                    self.changes(
                        store.rows_added(FACT_VIEW, last_merged, latest_batch)
                    ),
                )

        self.table = open_table(store.state().edition)
        return start_stream(
            store.commits(files_per_batch),
            process_commits,
            f"{self.folder}/checkpoint",
            interval,
        )

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("view_id", "user_id")

    def changes(self, batch_df: DataFrame) -> DataFrame:
        star = self.star.with_totals(
            materialize(key_totals(batch_df, [DIM_TITLE, DIM_DEVICE, DIM_DATE]))
        )
        breakdowns = {
            "total": (star.totals(DIM_DEVICE), "'all'"),
            "genre": (star.viewed(DIM_TITLE), "genre"),
            "device": (star.viewed(DIM_DEVICE), "device_type"),
            "month": (star.viewed(DIM_DATE), MONTH_LABEL),
            "weekend": (star.viewed(DIM_DATE), DAY_TYPE_LABEL),
        }
        return union_all(
            df.selectExpr(
                f"'{name}' AS breakdown", f"{label_expr} AS label", *_ADDITIVE_MEASURES
            )
            for name, (df, label_expr) in breakdowns.items()
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .selectExpr("*", f"{COMPLETION_PCT} AS completion_pct")
            .drop("completed_views")
        )
