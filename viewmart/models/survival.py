"""Viewer survival analysis: Kaplan-Meier curves and a one-vs-rest log-rank test per group.

After computing each viewer's first and last view date, all steps work on counts per group and number of days.
Window sizes are therefore bounded by the date range, regardless of how many viewers a group has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmart.functions.expressions import named_columns
from viewmart.functions.measures import sum_expressions
from viewmart.model import DIM_USER
from viewmart.operators.ranges import explode_range
from viewmart.sources.scratch import materialize
from viewmart.star import Star


def viewer_survival(star: Star, by: str = "plan", lapse_days: int = 90) -> DataFrame:
    """Return a survival curve for each value of the account column ``by``, with one row per observed tenure.

    ``tenure_days`` is the time between a viewer's first and last view. A viewer has lapsed if their last view is at
    least ``lapse_days`` before the latest view overall. Otherwise they are right-censored: their tenure is only a
    lower bound. See ``estimate_survival_curves`` for the output columns.
    """
    views_by_user = star.views("user_id", "full_date").groupBy("user_id")
    tenures = views_by_user.agg(
        *named_columns(
            last_day="max(full_date)",
            tenure_days="datediff(max(full_date), min(full_date))",
        )
    )
    viewer_counts = materialize(
        star.describe(tenures, DIM_USER).groupBy(by, "tenure_days", "last_day").count()
    )
    has_lapsed = (
        F.datediff(viewer_counts.selectExpr("max(last_day)").scalar(), "last_day")
        >= lapse_days
    )
    outcome_aggs = named_columns(
        lapsed="sum(if(has_lapsed, count, 0))", censored="sum(if(has_lapsed, 0, count))"
    )
    return estimate_survival_curves(
        viewer_counts.withColumn("has_lapsed", has_lapsed)
        .groupBy(by, "tenure_days")
        .agg(*outcome_aggs),
        by,
    )


def estimate_survival_curves(counts: DataFrame, by: str) -> DataFrame:
    """Compute Kaplan-Meier estimates from ``lapsed`` and ``censored`` counts per group and ``tenure_days``.

    ``at_risk`` counts viewers with at least that tenure, so censoring is treated as occurring after same-day lapses.
    ``survival`` is the probability of surviving beyond that tenure. ``logrank_chi2`` is the one-vs-rest log-rank
    statistic with one degree of freedom, and is null where its variance is 0.
    """
    cumulative_window = Window.partitionBy(by).orderBy("tenure_days")
    curves = _with_at_risk(counts, by).select(
        by, "tenure_days", "at_risk", "lapsed", "censored"
    )
    curves = materialize(
        curves.withColumn(
            "survival",
            F.product(F.expr("1 - lapsed / at_risk")).over(cumulative_window),
        )
    )
    return curves.join(_compute_log_rank(curves, by), by)


def _with_at_risk(counts: DataFrame, *by: str) -> DataFrame:
    tenure_desc_window = Window.partitionBy(*by).orderBy(F.desc("tenure_days"))
    return counts.withColumn(
        "at_risk", F.expr("sum(lapsed + censored)").over(tenure_desc_window)
    )


def _compute_log_rank(curves: DataFrame, by: str) -> DataFrame:
    """Compute log-rank statistics, backfilling ``at_risk`` over tenure gaps, where other groups may have lapses."""
    pooled = _with_at_risk(
        curves.groupBy("tenure_days").agg(
            *named_columns(**sum_expressions("lapsed", "censored"))
        )
    )
    pooled = pooled.selectExpr(
        "tenure_days AS day", "at_risk AS all_at_risk", "lapsed AS all_lapsed"
    )
    start_day_sql = f"lag(tenure_days + 1, 1, 0) OVER (PARTITION BY {by} ORDER BY tenure_days) AS since"
    risk_sets = explode_range(
        curves.selectExpr("*", start_day_sql), "since", "tenure_days", "day", row_key=by
    ).join(pooled, "day")
    tie_correction_sql = (
        "coalesce(try_divide(all_at_risk - all_lapsed, all_at_risk - 1), 0)"
    )
    aggregates = named_columns(
        excess="sum(if(day = tenure_days, lapsed, 0) - all_lapsed * share)",
        variance=f"sum(all_lapsed * share * (1 - share) * {tie_correction_sql})",
    )
    group_stats = (
        risk_sets.selectExpr("*", "at_risk / all_at_risk AS share")
        .groupBy(by)
        .agg(*aggregates)
    )
    return group_stats.selectExpr(
        by, "try_divide(excess * excess, variance) AS logrank_chi2"
    )
