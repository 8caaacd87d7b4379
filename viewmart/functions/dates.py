"""Date arithmetic independent of the session time zone and locale."""

from viewmart.functions.expressions import array_literal

# Weekday names stored in the date dimension, starting with Monday.
WEEKDAY_NAMES = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")

# Report labels derived from date dimension columns.
DAY_TYPE_LABEL = "if(is_weekend = 1, 'Fim de semana', 'Dia de semana')"
MONTH_LABEL = "format_string('%04d-%02d', year, month)"
QUARTER_LABEL = "concat(year, '-Q', quarter)"


def calendar_fields(date_expr: str) -> dict[str, str]:
    """Return the expressions that derive the date dimension's attributes from a date."""
    return {
        "weekday_name": f"{array_literal(WEEKDAY_NAMES)}[weekday({date_expr})]",
        "month": f"month({date_expr})",
        "year": f"year({date_expr})",
        "quarter": f"quarter({date_expr})",
        "is_weekend": f"if(weekday({date_expr}) >= 5, 1, 0)",
    }


def calendar_month_diff(start_date: str, end_date: str) -> str:
    """Return the number of calendar months from ``start_date`` to ``end_date``, ignoring the day of month."""
    return f"(12 * (year({end_date}) - year({start_date})) + month({end_date}) - month({start_date}))"


def hour_start(timestamp: str) -> str:
    """Truncate a TIMESTAMP_NTZ to the hour, preserving its type."""
    return f"(CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp})))"
