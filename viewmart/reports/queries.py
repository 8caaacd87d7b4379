"""Entry points that run the reports, dashboard datasets and listings on the star schema stored in a folder."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.reports import dashboard, listings, standard
from viewmart.sources.store import open_star


def top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most viewed titles."""
    return standard.top_titles(open_star(spark, folder))


def user_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten users, ranked by minutes watched."""
    return standard.user_ranking(open_star(spark, folder))


def device_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completion rate per device type."""
    return standard.device_completion(open_star(spark, folder))


def monthly_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Return view counts and minutes watched per month."""
    return standard.monthly_audience(open_star(spark, folder))


def genre_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return view counts by plan and genre."""
    return standard.genre_by_plan(open_star(spark, folder))


def top_user_per_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top user by watch time for each plan."""
    return standard.top_user_per_plan(open_star(spark, folder))


def best_rated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five highest-rated titles with at least ten ratings."""
    return standard.best_rated_titles(open_star(spark, folder))


def weekend_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return view counts and average minutes per view for weekends and weekdays."""
    return standard.weekend_split(open_star(spark, folder))


def above_average_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return users who watched more minutes than the average viewer."""
    return standard.above_average_users(open_star(spark, folder))


def content_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return view counts by content type and age rating."""
    return standard.content_mix(open_star(spark, folder))


def kpi_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard KPI: views, hours and completion rate."""
    return dashboard.kpi_totals(open_star(spark, folder))


def kpi_top_title(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard KPI: the most viewed title."""
    return dashboard.kpi_top_title(open_star(spark, folder))


def kpi_top_user(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard KPI: the top user by watch time and their total hours."""
    return dashboard.kpi_top_user(open_star(spark, folder))


def top_titles_series(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard chart: the eight most viewed titles."""
    return dashboard.top_titles_series(open_star(spark, folder))


def monthly_minutes_series(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard chart: minutes watched per month."""
    return dashboard.monthly_minutes_series(open_star(spark, folder))


def device_views(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard chart: views per device type."""
    return dashboard.device_views(open_star(spark, folder))


def device_completion_series(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard chart: completion rate per device type."""
    return dashboard.device_completion_series(open_star(spark, folder))


def genre_views(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard chart: views per genre."""
    return dashboard.genre_views(open_star(spark, folder))


def weekend_views(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard chart: views on weekdays and on weekends."""
    return dashboard.weekend_views(open_star(spark, folder))


def best_rated_table(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard table: the five highest-rated titles with their genre."""
    return dashboard.best_rated_table(open_star(spark, folder))


def list_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return a numbered list of genres."""
    return listings.list_genres(open_star(spark, folder))


def titles_in_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return a numbered list of titles for each genre."""
    return listings.titles_in_genre(open_star(spark, folder))


def list_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return a numbered list of users."""
    return listings.list_users(open_star(spark, folder))


def list_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return a numbered list of devices."""
    return listings.list_devices(open_star(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each table in the star schema."""
    return listings.table_row_counts(open_star(spark, folder))


def read_star(spark: SparkSession, folder: str) -> DataFrame:
    """Register the five tables with Spark SQL and return the denormalized viewing history."""
    star = open_star(spark, folder)
    star.register()
    return listings.viewing_history(star)
