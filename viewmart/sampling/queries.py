"""Entry points that compute weights and samples from the star schema stored in a folder."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.sampling import weights
from viewmart.sources.store import open_star


def rank_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return a Zipf weight for each user, based on their position and plan."""
    return weights.user_weights(open_star(spark, folder).dim_user)


def seeded_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each title a reproducible random position and the corresponding Zipf weight."""
    return weights.title_weights(open_star(spark, folder).dim_title)


def calendar_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return a weight for each date, based on a weekend multiplier and a growth trend."""
    return weights.calendar_weights(open_star(spark, folder).dim_date)


def weighted_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible sample of views, drawn with replacement and weighted by minutes watched."""
    return weights.sample_views(open_star(spark, folder))


def sample_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample as many valid, skewed combinations of user, title, device and date as there are fact rows."""
    star = open_star(spark, folder)
    return weights.sample_view_keys(star, star.fact_view.count())


def rake_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return raking weights that make viewers representative of all users by plan, age and country."""
    return weights.rake_weights(open_star(spark, folder))
