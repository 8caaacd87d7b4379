"""Explode rows over integer ranges and fill gaps in date series."""

from typing import Literal

from pyspark.sql import DataFrame

from viewmart.functions.dates import calendar_month_diff

_NUMBERS_PER_CHUNK = 4096


def explode_range(
    rows: DataFrame, start: str, end: str, output_col: str, *, row_key: str
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, added as ``output_col``.

    Ranges are split into chunks and repartitioned, so a very long range does not overload a single task.
    """
    chunks = rows.filter(f"{start} <= {end}").selectExpr(
        "*", f"explode(sequence({start}, {end}, {_NUMBERS_PER_CHUNK})) AS _from"
    )
    explode_expr = f"explode(sequence(_from, least(_from + {_NUMBERS_PER_CHUNK - 1}, {end}))) AS {output_col}"
    return (
        chunks.repartition(row_key, "_from").selectExpr("*", explode_expr).drop("_from")
    )


def fill_gaps(
    series: DataFrame, date_col: str, step: Literal["day", "month"]
) -> DataFrame:
    """Add a row of zeros for each missing day or month within a series that has one row per ``date_col`` value.

    The calendar bounds the length of the series, so it is safe to sort in a single partition.
    """
    if step == "day":
        gap_expr = f"datediff(_next, {date_col})"
        date_expr = f"date_add({date_col}, _offset)"
    else:
        gap_expr = calendar_month_diff(date_col, "_next")
        date_expr = f"add_months({date_col}, _offset)"
    value_exprs = (
        f"if(_offset = 0, {name}, 0) AS {name}"
        for name in series.columns
        if name != date_col
    )
    return (
        series.selectExpr("*", f"lead({date_col}) OVER (ORDER BY {date_col}) AS _next")
        .selectExpr(
            "*", f"explode(sequence(0, coalesce({gap_expr}, 1) - 1)) AS _offset"
        )
        .selectExpr(f"{date_expr} AS {date_col}", *value_exprs)
    )
