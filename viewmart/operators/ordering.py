"""Row numbers, running totals and lags over a global ordering, without a single-partition window.

Rows are range-partitioned and processed within each partition. One or two rows per partition are then collected to
compute the offsets from earlier partitions. ``order_by`` must define a total order.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from viewmart.functions.expressions import array_literal, named_columns
from viewmart.operators.skew import HotKeys, get_shuffle_partitions
from viewmart.sources.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row number within the partition in the low 33 bits.
_ROW_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def number_rows(
    rows: DataFrame, order_by: Order, output_col: str = "position", start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers from ``start`` in the given order, as ``output_col``. Takes one shuffle."""
    partitioned = materialize(
        rows.orderBy(*order_by).selectExpr(
            "*", "spark_partition_id() AS _range", f"{_ROW_IN_PARTITION} AS _row"
        )
    )
    row_counts = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    return partitioned.withColumn(
        output_col, F.expr(f"{array_literal(offsets)}[_range] + _row")
    ).drop("_range", "_row")


def running_totals(
    rows: DataFrame,
    order_by: Order,
    totals: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each expression in ``totals``. Values must be non-null.

    The sums restart for each group of ``within`` columns. A large group can span many range partitions.
    """
    partition_window = Window.partitionBy("_range").orderBy(*within, *order_by)
    group_window = Window.partitionBy("_range", *within).orderBy(*order_by)
    cumulative_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partitioned = materialize(
        rows.repartitionByRange(*within, *order_by)
        .selectExpr("*", "spark_partition_id() AS _range")
        .repartitionById(get_shuffle_partitions(rows), "_range")
        .withColumns(
            {
                "_row": F.row_number().over(partition_window),
                "_last": F.expr("lead(false, 1, true)").over(partition_window),
            }
        )
        .withColumns(
            {
                "_row_in_group": F.row_number().over(group_window),
                **{
                    name: F.expr(f"sum({value})").over(cumulative_window)
                    for name, value in totals.items()
                },
            }
        )
    )
    boundary_rows = (
        partitioned.filter("_row = 1 OR _last")
        .select("_range", "_row", "_last", *within, *totals)
        .collect()
    )
    in_first_group = "_row = _row_in_group"
    global_totals = {
        name: F.expr(
            f"{name} + if({in_first_group}, {array_literal(offsets)}[_range], 0)"
        )
        for name, offsets in _compute_range_offsets(
            boundary_rows, list(totals), within
        ).items()
    }
    return partitioned.withColumns(global_totals).drop(
        "_range", "_row", "_last", "_row_in_group"
    )


def _compute_range_offsets(
    boundary_rows: list[Row], totals: list[str], within: Sequence[str]
) -> dict[str, list]:
    """Return, for each total and partition, the sum of the partition's first group over all earlier partitions."""
    first_rows = {row["_range"]: row for row in boundary_rows if row["_row"] == 1}
    last_rows = {row["_range"]: row for row in boundary_rows if row["_last"]}
    offsets = {name: [0] * (max(first_rows, default=0) + 1) for name in totals}
    prev_group, prev_totals = None, {}
    for index in sorted(first_rows):
        first_group, last_group = (
            [row[name] for name in within]
            for row in (first_rows[index], last_rows[index])
        )
        for name in totals:
            if first_group == prev_group:
                offsets[name][index] = prev_totals[name]
            prev_totals[name] = last_rows[index][name] + (
                offsets[name][index] if last_group == first_group else 0
            )
        prev_group = last_group
    return offsets


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows with their ``position``. Spark applies the limit per task before the shuffle."""
    ranked = rows.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(f"position <= {k}")


def with_previous(
    rows: DataFrame,
    key: str,
    order_by: Order,
    lag_cols: Mapping[str, str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add values from the previous row with the same ``key``. ``lag_cols`` maps output names to source columns.

    Non-skewed keys use a window. Rows with hot keys are numbered across tasks and self-joined to the previous row.
    """
    hot_keys = HotKeys.find(rows if probe is None else probe, [key])
    window = Window.partitionBy(key).orderBy(*order_by)
    lag_exprs = {name: F.lag(column).over(window) for name, column in lag_cols.items()}
    if not hot_keys:
        return rows.withColumns(lag_exprs)
    numbered = number_rows(rows.filter(hot_keys.condition), [key, *order_by], "_place")
    # Wrap the join key in a struct to make the join null-safe, matching the window's behaviour.
    prev_rows = numbered.select(
        *named_columns(_slot=f"struct({key}, _place + 1 AS _place)", **lag_cols)
    )
    hot_rows = numbered.selectExpr(
        *rows.columns, f"struct({key}, _place) AS _slot"
    ).join(prev_rows, "_slot", "left")
    return (
        rows.filter(f"NOT ({hot_keys.condition})")
        .withColumns(lag_exprs)
        .unionByName(hot_rows.drop("_slot"))
    )
