"""Churn prediction for recently active viewers."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from viewmart.functions.expressions import literal, named_columns
from viewmart.models.holdout import HOLDOUT_DAYS, join_view_dimensions, split_by_date
from viewmart.sources.scratch import materialize_with_metrics
from viewmart.star import Star

_FEATURES = (
    "recency",
    "recent_days",
    "recent_views",
    "earlier_days",
    "tenure",
    "missed_visits",
)
# Smoothing term added to a user's active span, so that a single visit implies a rate of one per month.
_VISIT_RATE_PRIOR_DAYS = 30


def predict_churn(star: Star, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return the holdout churn label and predicted probability for users active in the ``days`` before the holdout.

    A logistic regression is trained on a snapshot from one period earlier, whose labels are already known, so no
    holdout data leaks into training.
    """
    split = split_by_date(
        join_view_dimensions(star, "user_id").groupBy("user_id", "full_date").count(),
        days,
    )
    visits = split.past.selectExpr(
        "user_id", "count", f"datediff({split.start}, full_date) AS days_before"
    )
    snapshots, metrics = materialize_with_metrics(
        _build_feature_snapshots(visits, days),
        examples="count_if(periods_back = 1)",
        churned="count_if(periods_back = 1 AND label = 1)",
    )
    if 0 < metrics["churned"] < metrics["examples"]:
        probability = _fit_churn_model(snapshots.filter("periods_back = 1"))
    else:
        probability = literal((metrics["churned"] + 1) / (metrics["examples"] + 2))
    retained_users = (
        split.holdout.select("user_id").distinct().selectExpr("user_id", "0 AS churned")
    )
    scoring_df = snapshots.filter("periods_back = 0").join(
        retained_users, "user_id", "left"
    )
    return scoring_df.selectExpr(
        "user_id", "coalesce(churned, 1) AS churned", f"{probability} AS probability"
    )


def _build_feature_snapshots(visits: DataFrame, days: int) -> DataFrame:
    """Build features and labels for active users as of the holdout start and as of one period earlier."""
    snapshot_visits = visits.selectExpr("*", "explode(array(0, 1)) AS periods_back")
    visit_ages = snapshot_visits.selectExpr(
        "*", f"days_before - {days} * periods_back AS age"
    )
    user_activity = visit_ages.groupBy("user_id", "periods_back").agg(
        *named_columns(
            latest="min(age) FILTER (WHERE age > 0)",
            earliest="max(age)",
            active_days=f"count_if(age BETWEEN 1 AND {days})",
            views=f"sum(count) FILTER (WHERE age BETWEEN 1 AND {days})",
            older_days=f"count_if(age > {days})",
            label="if(min(age) > 0, 1D, 0D)",
        )
    )
    features = named_columns(
        recency="ln(latest)",
        recent_days="ln(active_days)",
        recent_views="ln(views)",
        earlier_days="log1p(older_days)",
        tenure="ln(earliest)",
        # Expected number of visits since the last one, given the user's historical visit rate.
        missed_visits=f"log1p(latest * (active_days + older_days) / (earliest - latest + {_VISIT_RATE_PRIOR_DAYS}))",
    )
    return user_activity.filter("active_days > 0").select(
        "user_id", "periods_back", "label", *features
    )


def _fit_churn_model(training_df: DataFrame) -> str:
    """Fit a logistic regression and return the churn probability as a SQL expression over the features."""
    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(training_df)
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-2).fit(
        vectors
    )
    terms = (
        f"{literal(float(weight))} * {name}"
        for name, weight in zip(_FEATURES, model.coefficients)
    )
    return (
        f"round(1 / (1 + exp(-({literal(model.intercept)} + {' + '.join(terms)}))), 6)"
    )
