"""Estimate additive user and title effects.

Observations have a user_id, a title_id, a ``weight`` and a weighted ``residual``. An effect is the weighted mean
residual, regularised towards 0 by adding ``shrinkage`` to the total weight.
"""

from pyspark.sql import DataFrame

from viewmart.functions.expressions import literal, named_columns
from viewmart.operators.skew import lookup_join, repeated_lookup
from viewmart.sources.scratch import materialize

_SWEEPS_PER_CHECKPOINT = 3


def fit_title_effects(
    observations: DataFrame, shrinkage: float, sweeps: int
) -> DataFrame:
    """Fit each title's ``effect`` with ``sweeps`` iterations of alternating least squares, starting with titles."""
    title_effects = _refit_effects(observations, "title_id", shrinkage, given="0")
    with (
        repeated_lookup(observations, "user_id", spread_by="title_id") as join_on_user,
        repeated_lookup(observations, "title_id", spread_by="user_id") as join_on_title,
    ):
        for remaining_sweeps in reversed(range(sweeps - 1)):
            user_effects = _refit_effects(
                join_on_title(title_effects), "user_id", shrinkage
            )
            title_effects = _refit_effects(
                join_on_user(user_effects), "title_id", shrinkage
            )
            if remaining_sweeps % _SWEEPS_PER_CHECKPOINT == 0:
                title_effects = materialize(title_effects)
    return title_effects


def with_effects(
    views: DataFrame,
    observations: DataFrame,
    shrinkage: float,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add an ``effect`` column that sums each view's title and user effects. Unseen titles and users contribute 0.

    Runs a single sweep, because further ones barely change predictions. If given, ``probe`` is used instead of
    ``observations`` to detect skewed title keys.
    """
    title_effects = materialize(
        _refit_effects(observations, "title_id", shrinkage, given="0")
    )
    joined = lookup_join(
        observations, title_effects, "title_id", spread_by="view_id", probe=probe
    )
    user_effects = materialize(_refit_effects(joined, "user_id", shrinkage))
    df = views
    for key, effects in (("title_id", title_effects), ("user_id", user_effects)):
        df = lookup_join(
            df,
            effects.toDF(key, f"_{key}_effect"),
            key,
            "left",
            spread_by="view_id",
            probe=views,
        )
    return df.selectExpr(
        *views.columns,
        "coalesce(_title_id_effect, 0) + coalesce(_user_id_effect, 0) AS effect",
    )


def _refit_effects(
    df: DataFrame, key: str, shrinkage: float, given: str = "effect"
) -> DataFrame:
    """Fit one effect per ``key`` to the residuals, holding the other factor's effect fixed at ``given``."""
    effect = f"sum(residual - weight * {given}) / (sum(weight) + {literal(shrinkage)})"
    return df.groupBy(key).agg(*named_columns(effect=effect))
