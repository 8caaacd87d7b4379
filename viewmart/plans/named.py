"""Run a report, listing or sampling query by name with caller-supplied parameters."""

import inspect

from pyspark.sql import DataFrame

from viewmart.reports import dashboard, listings
from viewmart.reports.standard import REPORTS
from viewmart.sampling import weights
from viewmart.sources.results import write_result
from viewmart.star import Star


class ParameterError(ValueError):
    """Raised when a query name is unknown or its parameters are invalid."""


def _get_title_weights(star: Star, seed: int = weights.DEFAULT_SEED) -> DataFrame:
    return weights.title_weights(star.dim_title, seed)


def _sample_view_keys(
    star: Star, n: int | None = None, seed: int = weights.DEFAULT_SEED
) -> DataFrame:
    return weights.sample_view_keys(
        star, star.fact_view.count() if n is None else n, seed
    )


NAMED_QUERIES = {
    **REPORTS,
    **{name: getattr(dashboard, name) for name in dashboard.PANELS},
    "list_genres": listings.list_genres,
    "titles_in_genre": listings.titles_in_genre,
    "list_users": listings.list_users,
    "list_devices": listings.list_devices,
    "table_row_counts": listings.table_row_counts,
    "seeded_shuffle": _get_title_weights,
    "weighted_sample": weights.sample_views,
    "sample_combinations": _sample_view_keys,
}

PARAMETERS = {"genre": str, "k": int, "min_ratings": int, "n": int, "seed": int}


def get_query_parameters(name: str) -> list[str]:
    return [
        parameter
        for parameter in inspect.signature(NAMED_QUERIES[name]).parameters
        if parameter in PARAMETERS
    ]


def run_named_query(
    star: Star, name: str, folder: str, file_format: str = "parquet", **parameters
) -> DataFrame:
    """Write a query's result to ``<folder>/<name>`` and read it back. Unsupported parameters raise ``ParameterError``."""
    if name not in NAMED_QUERIES:
        raise ParameterError(f"there is no query named {name}")
    for parameter, value in parameters.items():
        if parameter not in get_query_parameters(name):
            raise ParameterError(
                f"{name} takes {', '.join(get_query_parameters(name)) or 'no parameters'}, not {parameter}"
            )
        if parameter in ("k", "min_ratings", "n") and value < 0:
            raise ParameterError(f"{parameter} cannot be negative")
    return write_result(
        NAMED_QUERIES[name](star, **parameters), f"{folder}/{name}", file_format
    )
