"""Helpers for building Spark expressions from Python values and SQL strings."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

LiteralValue = str | int | float | Decimal | date | None


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword for ``select`` or ``agg``, e.g. ``named_columns(views="count(*)")``."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def literal(value: LiteralValue) -> str:
    """Format a value as a typed SQL literal. Floats get a double suffix so Spark does not parse them as decimals."""
    match value:
        case None:
            return "NULL"
        case str():
            return (
                "'"
                + value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("$", "\\u0024")
                + "'"
            )
        case int():
            return str(value)
        case float():
            return f"{float(value)!r}D"
        case Decimal():
            return f"{value:f}BD"
        case datetime():
            return f"TIMESTAMP_NTZ'{value.isoformat()}'"
        case date():
            return f"DATE'{value.isoformat()}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def array_literal(values: Iterable[LiteralValue]) -> str:
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable[LiteralValue]) -> str:
    return f"{expression} IN ({', '.join(map(literal, values))})"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Concatenate the names whose condition is true into a sorted, comma-separated string ('' if none match)."""
    name_exprs = (
        f"if({conditions[name]}, {literal(name)}, NULL)" for name in sorted(conditions)
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


def uniform(seed: int, *keys: str) -> str:
    """Hash the seed and keys to a pseudo-random double in [0, 1), independent of partitioning and task retries."""
    return f"(shiftrightunsigned(xxhash64({seed}L, {', '.join(keys)}), 11) / {literal(2.0**53)})"
