"""Star schema DataFrames, with the joins and aggregations shared by all analyses."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import DataFrame

from viewmart.functions.expressions import named_columns
from viewmart.functions.measures import MEASURE_COLUMNS, MEASURES, sum_expressions
from viewmart.model import (
    DIM_DATE,
    DIM_DEVICE,
    DIM_TITLE,
    DIM_USER,
    DIMENSIONS,
    FACT_VIEW,
    STAR_TABLES,
    Table,
)
from viewmart.operators.skew import can_broadcast, disable_broadcast, join_wide_tables

# Measures per user, title, device and day. ``dimension`` is an index into ``DIMENSIONS``.
KEY_TOTALS = Table(
    "key_totals",
    {"dimension": "int", "id": "bigint", **dict.fromkeys(MEASURES, "bigint")},
)

_GROWING_DIMENSIONS = (DIM_USER, DIM_TITLE)

# Attributes that ``Star.views`` can select from each dimension, mapped to their SQL expressions.
_ATTRIBUTES = {
    table: {name: name for name in table.columns if name != table.key}
    for table in DIMENSIONS
}
_ATTRIBUTES[DIM_DATE]["month_start"] = "trunc(full_date, 'MM')"


def key_totals(
    views_df: DataFrame, dimensions: Collection[Table] = DIMENSIONS
) -> DataFrame:
    """Aggregate the given views into ``KEY_TOTALS`` rows in a single scan."""
    stack_args = ", ".join(
        f"{DIMENSIONS.index(table)}, {table.key}" for table in dimensions
    )
    unpivoted_df = views_df.selectExpr(
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, id)", *MEASURE_COLUMNS
    )
    return unpivoted_df.groupBy("dimension", "id").agg(*named_columns(**MEASURES))


class Star:
    """A star schema snapshot of the viewing history. Each table is loaded lazily."""

    def __init__(
        self,
        load_table: Callable[[Table], DataFrame],
        totals_df: DataFrame | None = None,
    ):
        self.table = cache(load_table)
        self._stored_totals = totals_df

    @classmethod
    def of(cls, **tables: DataFrame) -> Star:
        """Build a ``Star`` from DataFrames of any source, keyed by table name."""
        return cls(lambda table: tables[table.name])

    @property
    def dim_user(self) -> DataFrame:
        return self.table(DIM_USER)

    @property
    def dim_title(self) -> DataFrame:
        return self.table(DIM_TITLE)

    @property
    def dim_device(self) -> DataFrame:
        return self.table(DIM_DEVICE)

    @property
    def dim_date(self) -> DataFrame:
        return self.table(DIM_DATE)

    @property
    def fact_view(self) -> DataFrame:
        return self.table(FACT_VIEW)

    def with_views(self, views_df: DataFrame) -> Star:
        """Return a ``Star`` with the same dimensions and a different fact table, such as an incremental batch."""
        return Star(lambda table: views_df if table is FACT_VIEW else self.table(table))

    def with_totals(self, totals_df: DataFrame) -> Star:
        """Return a copy that reads ``totals`` from precomputed ``KEY_TOTALS`` instead of the fact table."""
        return Star(self.table, totals_df)

    def register(self) -> None:
        """Register the five tables by name as temporary views for ``spark.sql``."""
        for table in STAR_TABLES:
            self.table(table).createOrReplaceTempView(table.name)

    def totals(self, dimension: Table) -> DataFrame:
        """Return the measures grouped by a dimension's foreign key, including keys missing from the dimension."""
        if self._stored_totals is None:
            return self.fact_view.groupBy(dimension.key).agg(*named_columns(**MEASURES))
        totals_df = self._stored_totals.filter(
            f"dimension = {DIMENSIONS.index(dimension)}"
        )
        return totals_df.drop("dimension").withColumnRenamed("id", dimension.key)

    def viewed(self, dimension: Table) -> DataFrame:
        """Return dimension rows that have views, with their measures. Aggregating first makes the join one-to-one."""
        return self.describe(self.totals(dimension), dimension)

    def describe(self, df: DataFrame, dimension: Table) -> DataFrame:
        """Join a dimension to ``df``, dropping unmatched rows. Assumes ``df`` has only a few rows per join key.

        Users and titles use a shuffle join, since their free text may be far larger than their file sizes suggest.
        """
        dim_df = self.table(dimension)
        return df.join(
            disable_broadcast(dim_df) if dimension in _GROWING_DIMENSIONS else dim_df,
            dimension.key,
        )

    def views(self, *columns: str, known: Collection[Table] = ()) -> DataFrame:
        """Return one row per view. ``columns`` may include any star schema column and ``month_start``.

        A view is dropped if it has no match in a dimension that supplies a column or is listed in ``known``.
        """
        join_dims = (
            table
            for table in reversed(DIMENSIONS)
            if table in known or _get_attribute_exprs(table, columns)
        )
        dim_dfs = {
            dimension.key: self._narrowed(dimension, columns) for dimension in join_dims
        }
        return join_wide_tables(
            self.fact_view, dim_dfs, spread_by="view_id"
        ).selectExpr(*dict.fromkeys(columns))

    def summarize(self, *columns: str) -> DataFrame:
        """Aggregate the measures by ``columns``, over the same rows as ``views``.

        A user or title dimension that is too large to broadcast is joined after pre-aggregating by its key.
        """
        for dimension in _GROWING_DIMENSIONS:
            dim_attributes = _get_attribute_exprs(dimension, columns)
            if dim_attributes and not can_broadcast(
                dim_df := self._narrowed(dimension, columns)
            ):
                pre_agg_keys = dict.fromkeys(
                    [
                        dimension.key,
                        *(name for name in columns if name not in dim_attributes),
                    ]
                )
                joined_df = self._measure(*pre_agg_keys).join(
                    disable_broadcast(dim_df), dimension.key
                )
                return joined_df.groupBy(*columns).agg(
                    *named_columns(**sum_expressions(*MEASURES))
                )
        return self._measure(*columns)

    def _measure(self, *columns: str) -> DataFrame:
        return (
            self.views(*columns, *MEASURE_COLUMNS)
            .groupBy(*columns)
            .agg(*named_columns(**MEASURES))
        )

    def _narrowed(self, dimension: Table, columns: Collection[str]) -> DataFrame:
        return self.table(dimension).select(
            dimension.key, *named_columns(**_get_attribute_exprs(dimension, columns))
        )


def _get_attribute_exprs(dimension: Table, columns: Collection[str]) -> dict[str, str]:
    return {
        name: sql for name, sql in _ATTRIBUTES[dimension].items() if name in columns
    }
