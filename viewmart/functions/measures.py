"""Additive view measures and the rates derived from them.

Only sums and counts are passed between aggregation levels, so totals can be merged and rolled up exactly.
"""

from viewmart.functions.rounding import ratio_half_up

MEASURE_COLUMNS = ("minutes_watched", "completed", "rating")

MEASURES = {
    "view_count": "count(*)",
    "total_minutes": "sum(minutes_watched)",
    "completed_views": "sum(completed)",
    "rating_count": "count(rating)",
    "rating_sum": "coalesce(sum(rating), 0)",
}

COMPLETION_PCT = ratio_half_up("100 * completed_views", "view_count", 1)
AVG_MINUTES = ratio_half_up("total_minutes", "view_count", 1)
AVG_RATING = ratio_half_up("rating_sum", "rating_count", 2)


def sum_expressions(*columns: str) -> dict[str, str]:
    """Return a sum expression for each column, keyed by column name."""
    return {name: f"sum({name})" for name in columns}
