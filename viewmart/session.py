"""SparkSession factory with default settings tuned for the viewmart jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a call site for every column expression takes longer than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An ingest micro-batch compiles more classes than the default cache size of 100, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# These apply unless the cluster or the caller has set them.
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Large enough to broadcast the id and genre columns of several million titles.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets identical stages of an iterative job reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results do not depend on its settings, so any other Spark 4.1 session also works."""
    builder = SparkSession.builder.appName("viewmart").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, _DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their names."""
    missing = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing:
        spark.conf.set(name, settings[name])
    return missing
