"""SparkSession setup shared by the CLI and the tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Popular movies skew joins, so split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The study exceeds the default limit of 100 generated classes and reuses them across stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("reelgauge")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply settings to a running session without overriding explicitly configured values."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
