"""Consecutive surrogate key generation."""

from pyspark.sql import DataFrame

from viewmart.operators.ordering import Order, number_rows


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum value of ``key``, or 0 if the table is empty."""
    return df.selectExpr(f"coalesce(max({key}), 0)").first()[0]


def assign_keys(new: DataFrame, highest: int, key: str, order_by: Order) -> DataFrame:
    """Assign consecutive ``key`` values from ``highest + 1`` in the given total order. Existing gaps are not filled."""
    return number_rows(new.drop(key), order_by, key, start=highest + 1)
