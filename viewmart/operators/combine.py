"""Helpers for combining DataFrames and running Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from viewmart.functions.expressions import literal

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 10


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), tables)


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one (table_name, row_count) row per table, in input order, computed in a single pass."""
    tagged = union_all(
        df.selectExpr(f"{index} AS source") for index, df in enumerate(tables.values())
    )
    counts = tagged.selectExpr(
        *(
            f"count_if(source = {index}) AS count_{index}"
            for index in range(len(tables))
        )
    )
    stack_args = ", ".join(
        f"{literal(name)}, count_{index}" for index, name in enumerate(tables)
    )
    return counts.selectExpr(
        f"stack({len(tables)}, {stack_args}) AS (table_name, row_count)"
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle.

    Actions inherit the caller's job group and scratch scope. All of them finish before the first failure is raised.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
