"""As-of join: match each row to the latest history record for its key at or before its timestamp.

To avoid join fan-out, both tables are unioned and sorted per key, and each row takes the last preceding history
record. This needs one shuffle and a window. Events for hot keys are instead sorted across many tasks and matched
on a running count of history records.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from viewmart.functions.expressions import named_columns
from viewmart.operators.combine import union_all
from viewmart.operators.ordering import running_totals
from viewmart.operators.skew import HotKeys, lookup_join

_ORDER = ("_time", "_is_row", "_id")


class TimestampedTable(NamedTuple):
    """A table with the names of its timestamp column (``time``) and row identifier column (``id``)."""

    table: DataFrame
    time: str
    id: str


def as_of_join(
    rows: TimestampedTable,
    history: TimestampedTable,
    on: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add a ``match`` struct to each row: the latest history record with the same join key at or before its time.

    Timestamp ties go to the highest id, and duplicate history records count once. Null keys and timestamps never
    match. ``probe`` is a cheaper table with the join keys of both sides, used for hot key detection.
    """

    def to_events(side: TimestampedTable, is_row: int, struct_col: str) -> DataFrame:
        return side.table.select(
            *on,
            *named_columns(
                _time=side.time,
                _is_row=str(is_row),
                _id=side.id,
                **{struct_col: "struct(*)"},
            ),
        )

    can_match = " AND ".join(f"{name} IS NOT NULL" for name in (*on, "_time"))
    row_events = to_events(rows, 1, "_own")
    history_events = to_events(history, 0, "match").filter(can_match)
    merged = row_events.filter(can_match).unionByName(
        history_events, allowMissingColumns=True
    )
    hot_keys = HotKeys.find(
        merged if probe is None else probe.dropna(subset=list(on)), on
    )

    window_sql = f"PARTITION BY {', '.join(on)} ORDER BY {', '.join(_ORDER)} ROWS UNBOUNDED PRECEDING"
    non_hot_events = merged.filter(f"NOT ({hot_keys.condition})").selectExpr(
        "*", f"last(match, true) OVER ({window_sql}) AS _latest"
    )
    results = [
        non_hot_events.filter("_is_row = 1").selectExpr("_own", "_latest AS match"),
        row_events.filter(f"NOT ({can_match})").selectExpr("_own", "NULL AS match"),
    ]
    if hot_keys:
        deduped_history = history_events.filter(hot_keys.condition).dropDuplicates(
            [*on, *_ORDER]
        )
        hot_events = merged.filter(f"_is_row = 1 AND {hot_keys.condition}").unionByName(
            deduped_history, allowMissingColumns=True
        )
        indexed_events = running_totals(
            hot_events, [*on, *_ORDER], {"_entry": "1 - _is_row"}
        )
        indexed_history = indexed_events.filter("_is_row = 0").select(
            *on, "_entry", "match"
        )
        hot_matches = lookup_join(
            indexed_events.filter("_is_row = 1").drop("match"),
            indexed_history,
            [*on, "_entry"],
            "left",
            spread_by="_id",
        )
        results.append(hot_matches.select("_own", "match"))
    return union_all(results).select("_own.*", "match")
