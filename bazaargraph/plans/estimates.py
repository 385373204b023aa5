"""Jobs that compute approximate metrics from fixed-size sketches with a small, known error."""

from pyspark.sql import DataFrame, SparkSession

from bazaargraph.operators import sketches
from bazaargraph.sources.scratch import new_scratch_path
from bazaargraph.sources.tables import (
    read_stored_edges,
    read_stored_events,
    stream_table,
)
from bazaargraph.sources.versions import VersionedTables
from bazaargraph.streaming.metrics import ApproxHeadlineCounts, HeavyHitterVertices


def approx_live_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain approximate headline counts over the stream without keeping every id in state."""
    job = ApproxHeadlineCounts(spark, output or new_scratch_path(spark, "headline"))
    return job.catch_up(
        stream_table(spark, data_dir, "market_events", max_files)
    ).result()


EXACT_LIVE_METRICS_SQL = """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products,
       count(DISTINCT seller_id) AS n_sellers, 2 * count(*) AS n_interactions
FROM market_events"""


def approx_heavy_vertices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Find heavy-hitter users, products and sellers in the stream using bounded memory."""
    job = HeavyHitterVertices(
        spark, output or new_scratch_path(spark, "heavy-vertices")
    )
    return job.catch_up(
        stream_table(spark, data_dir, "market_events", max_files)
    ).result()


def approx_weekly_audience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a user sketch per category and day, and estimate daily and seven-day distinct users."""
    tables = VersionedTables(spark, output or new_scratch_path(spark, "audiences"))
    tables.replace(
        {
            "daily": sketches.build_daily_audience_sketches(
                read_stored_events(spark, data_dir)
            )
        }
    )
    return sketches.estimate_weekly_audiences(tables.read("daily"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users each pair of categories has in common."""
    return sketches.estimate_audience_overlap(read_stored_events(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles for likes, intents and purchases in each category."""
    return sketches.estimate_price_quantiles(read_stored_events(spark, data_dir))


def approx_vertex_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices within two hops and within three hops of each vertex."""
    return sketches.estimate_vertex_reach(read_stored_edges(spark, data_dir))
