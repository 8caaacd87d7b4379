"""Entry points that run each data quality check on the bulk export or star stored in a folder."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.model import EXPORTS, STAR_TABLES
from viewmart.quality import checks, dependencies, plausibility
from viewmart.sources.scratch import new_scratch_folder
from viewmart.sources.store import open_star
from viewmart.sources.tables import read_export


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each required column of a bulk export."""
    return checks.check_not_null(read_export(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Count values in a bulk export that are outside their column's domain."""
    return checks.check_domains(
        read_export(spark, folder, [table for table in STAR_TABLES if table.domains])
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate keys and duplicate calendar dates in a bulk export."""
    return checks.check_unique(read_export(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count views in a bulk export that reference a user, title, device or date missing from the export."""
    return checks.check_foreign_keys(read_export(spark, folder))


def audit_star(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of every schema constraint in the stored star, e.g. after another tool has written to it."""
    star = open_star(spark, folder)
    return checks.run_checks(
        {table: star.table(table) for table in STAR_TABLES}, checks.STAR_NAMES
    )


def implausible_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored views that are inconsistent with their title or user, or duplicate another view."""
    return plausibility.find_implausible_views(open_star(spark, folder))


def unused_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users, titles, devices and dates that no view references."""
    return plausibility.find_unused_dimension_rows(open_star(spark, folder))


def discover_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Find the functional dependencies in a bulk export that hold for at least 99% of a table's rows."""
    tables = {
        EXPORTS[table].name: df for table, df in read_export(spark, folder).items()
    }
    return dependencies.discover_dependencies(
        tables, new_scratch_folder(spark, "violations")
    )
