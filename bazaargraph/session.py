"""SparkSession defaults. Every job also runs on a caller-provided session."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_WIDTH = "spark.sql.shuffle.partitions"

# Target row count per task for in-memory sorts and aggregations.
ROWS_PER_TASK = 250_000

# Reuse compiled code across codegen stages that differ only by id, as in iterative algorithms.
SHARED_STAGE_CODE = {"spark.sql.codegen.useIdInClassName": "false"}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of each column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A shared class loader and a larger codegen cache let streaming queries reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    **SHARED_STAGE_CODE,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("bazaargraph")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, or the default parallelism if unset in local mode."""
    if is_local(spark) and spark.conf.get(SHUFFLE_WIDTH, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_WIDTH))


def estimate_partitions(df: DataFrame) -> int:
    """Estimate the partitions ``df`` needs, at least ``get_shuffle_partitions``. Runs a count."""
    return max(
        get_shuffle_partitions(df.sparkSession), math.ceil(df.count() / ROWS_PER_TASK)
    )


@contextmanager
def holding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
