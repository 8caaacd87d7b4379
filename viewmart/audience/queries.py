"""Entry points that run each audience analysis against the star schema stored in a folder."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.audience import (
    accounts,
    concurrency,
    cube,
    duplicates,
    journeys,
    sketches,
    titles,
    trends,
)
from viewmart.model import WATCH_PROGRESS
from viewmart.sources.results import write_result
from viewmart.sources.scratch import new_scratch_folder
from viewmart.sources.store import open_star
from viewmart.sources.tables import read_table


def audience_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals and exact distinct viewers by plan, genre, device type and quarter, with all subtotals."""
    return cube.audience_cube(open_star(spark, folder))


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly minutes watched per genre, with running totals and month-over-month growth."""
    return trends.monthly_growth(open_star(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily view counts with exact daily, weekly and monthly active users."""
    return trends.daily_active_users(open_star(spark, folder))


def viewer_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, returning and lapsed viewers per month."""
    return trends.viewer_lifecycle(open_star(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention rates for each signup-month cohort."""
    return trends.cohort_retention(open_star(spark, folder))


def viewing_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each viewer's streaks of consecutive viewing days."""
    return trends.viewing_streaks(open_star(spark, folder))


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the viewing profile and rank of every account."""
    return accounts.user_profiles(open_star(spark, folder))


def plan_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the distribution of minutes watched per account for each plan."""
    return accounts.plan_engagement(open_star(spark, folder))


def free_heavy_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Find free-plan users who watch more than most premium viewers."""
    return accounts.free_heavy_viewers(open_star(spark, folder))


def country_age_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Return account and viewing totals by country and ten-year age bucket."""
    return accounts.country_age_audience(open_star(spark, folder))


def underage_viewing(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize views by users younger than the title's age rating."""
    return accounts.underage_viewing(open_star(spark, folder))


def title_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return reach, repeat viewing, completion and rating metrics for every title."""
    return titles.title_scorecard(open_star(spark, folder))


def title_long_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all titles by view count, with the cumulative share of views."""
    return titles.title_long_tail(open_star(spark, folder))


def monthly_genre_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five titles per month and genre, with their previous month's rank."""
    return titles.monthly_genre_charts(open_star(spark, folder))


def watch_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Return drop-off curves for films and series by device type."""
    return titles.watch_depth(open_star(spark, folder))


def co_viewed_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's five most similar titles by audience overlap."""
    return titles.co_viewed_titles(open_star(spark, folder))


def device_switching(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize device type transitions between consecutive views."""
    return journeys.device_switching(open_star(spark, folder))


def title_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score titles by weighted PageRank over the title transition graph."""
    return journeys.title_flow_rank(open_star(spark, folder))


def title_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group titles that are often watched consecutively."""
    return journeys.title_families(open_star(spark, folder))


def approx_genre_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct viewers per genre and month, with rollups derived from the stored sketches."""
    stored_sketches = write_result(
        sketches.reach_sketches(open_star(spark, folder)),
        new_scratch_folder(spark, "reach-sketches"),
    )
    return sketches.genre_reach(stored_sketches)


def approx_genre_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of shared viewers for each pair of genres."""
    return sketches.genre_overlap(open_star(spark, folder))


def approx_minutes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of minutes watched per content type and device type."""
    return sketches.minutes_quantiles(open_star(spark, folder))


def approx_hit_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find titles with at least 0.5% of all views, with estimated view counts."""
    return sketches.hit_titles(open_star(spark, folder))


def duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group likely duplicate accounts with the same age and country and a fuzzy name match."""
    return duplicates.duplicate_accounts(open_star(spark, folder).dim_user)


def peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's peak number of concurrent playbacks and the time it is first reached."""
    return concurrency.peak_concurrency(
        read_table(spark, folder, WATCH_PROGRESS), open_star(spark, folder).dim_title
    )


def widest_reach_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to twenty titles by greedy maximum coverage of distinct viewers."""
    return titles.widest_reach_titles(open_star(spark, folder))
