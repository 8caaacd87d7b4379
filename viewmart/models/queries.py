"""Entry points that load the star schema from a folder and fit a model to it."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.models import (
    churn,
    completion,
    curves,
    intervals,
    ratings,
    recommend,
    segments,
    sharing,
    survival,
)
from viewmart.sources.store import open_star


def adjusted_title_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return title ratings adjusted for rater bias and small sample sizes."""
    return ratings.adjusted_title_ratings(open_star(spark, folder))


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and predicted ratings for the last 90 days, training on earlier ratings."""
    return ratings.predict_ratings(open_star(spark, folder))


def predict_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the completion probability of each view in the last 90 days."""
    return completion.predict_completion(open_star(spark, folder))


def predict_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each recently active viewer's probability of churn, defined as no views in the last 90 days."""
    return churn.predict_churn(open_star(spark, folder))


def recommend_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten unwatched titles per viewer, based on the history before the last 90 days."""
    return recommend.recommend_titles(open_star(spark, folder))


def viewer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster viewers into six segments by genre distribution."""
    return segments.viewer_segments(open_star(spark, folder))


def forecast_daily_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and forecast daily views for the last four weeks."""
    return curves.forecast_daily_views(open_star(spark, folder))


def audience_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily growth and weekend lift for each plan."""
    return curves.audience_trend_fit(open_star(spark, folder))


def popularity_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a power law to title popularity for each genre."""
    return curves.popularity_curve_fit(open_star(spark, folder))


def detect_shared_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect accounts whose view volume, devices and preferences suggest sharing or unattended playback."""
    return sharing.detect_shared_accounts(open_star(spark, folder))


def completion_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completion rate per device type, with a 95% confidence interval bootstrapped over viewers."""
    return intervals.completion_intervals(open_star(spark, folder))


def rating_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean ratings for the five top-rated titles, with 95% confidence intervals bootstrapped over raters."""
    return intervals.rating_intervals(open_star(spark, folder))


def viewer_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate viewer retention over time for each plan and test whether it differs from the other plans."""
    return survival.viewer_survival(open_star(spark, folder))
