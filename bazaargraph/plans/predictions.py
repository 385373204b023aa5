"""Jobs that train a model on the stored tables and return its predictions.

The SQL queries cover only the columns that do not depend on a model, using the default cutoff.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from bazaargraph.models import (
    embeddings,
    forecast,
    listings,
    propensity,
    recommendations,
    segments,
    suspicion,
    verdicts,
)
from bazaargraph.plans.behaviour import STREAM_INTENT_OUTCOMES_SQL
from bazaargraph.plans.common_sql import NEIGHBOURS_CTE, STORED_EVENTS_CTE
from bazaargraph.sources.scratch import new_scratch_path
from bazaargraph.sources.tables import read_table, read_stored_edges, read_stored_events
from bazaargraph.sources.versions import VersionedTables

# By default, models that predict future behaviour train only on events before this timestamp.
TRAINING_CUTOFF = datetime(2025, 3, 14, tzinfo=UTC)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on events before the cutoff, and recommend ten unseen products to each user."""
    return recommendations.recommend(read_stored_events(spark, data_dir), cutoff)


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict whether a user's first intent for a product converts to a purchase within an hour."""
    return propensity.purchase_propensity(read_stored_events(spark, data_dir), cutoff)


FIRST_INTENTS_SQL = f"""
SELECT user_id, product_id, min(intent_time) AS first_intent,
       NOT arg_min(abandoned, intent_time) AS bought
FROM ({STREAM_INTENT_OUTCOMES_SQL})
GROUP BY ALL HAVING first_intent >= '{TRAINING_CUTOFF:%F %T}'"""


def activity_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast hourly likes, intents and purchases for the three days after the cutoff."""
    return forecast.activity_forecast(read_stored_events(spark, data_dir), cutoff)


ACTIVE_FORECAST_HOURS_SQL = f"""
WITH {STORED_EVENTS_CTE}
SELECT date_trunc('hour', event_time) AS hour_start, action_type, count(*) AS n_actual FROM timed
WHERE date_diff('hour', TIMESTAMP '{TRAINING_CUTOFF:%F %T}', event_time) BETWEEN 0 AND 71
    AND action_type IN ('AIME', 'VOUT', 'ACHAT')
GROUP BY ALL"""


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their like, intent and purchase counts."""
    return segments.user_segments(read_stored_events(spark, data_dir))


USER_ACTION_COUNTS_SQL = """
SELECT user_id, count(*) FILTER (action_type = 'AIME') AS n_likes,
       count(*) FILTER (action_type = 'VOUT') AS n_intents,
       count(*) FILTER (action_type = 'ACHAT') AS n_purchases
FROM market_events WHERE user_id IS NOT NULL GROUP BY user_id"""


def price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price from the other products, as pricing guidance for sellers."""
    return listings.price_estimates(read_stored_events(spark, data_dir))


MEDIAN_PRICES_SQL = f"""
WITH {STORED_EVENTS_CTE}
SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS actual_price
FROM stored WHERE product_id IS NOT NULL AND usable_price IS NOT NULL GROUP BY product_id"""


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict product categories from price, sellers and users to find miscategorised listings."""
    return listings.category_predictions(read_stored_events(spark, data_dir))


STATED_CATEGORIES_SQL = """
SELECT product_id, product_cat AS stated_category FROM market_events
WHERE product_id IS NOT NULL GROUP BY product_id, product_cat
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY count(product_cat) DESC, product_cat) = 1"""


def vertex_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and store low-dimensional vertex embeddings for similarity search."""
    tables = VersionedTables(spark, output or new_scratch_path(spark, "embeddings"))
    tables.replace(
        {"vectors": embeddings.vertex_embeddings(read_stored_edges(spark, data_dir))}
    )
    return tables.read("vectors")


NEIGHBOUR_COUNTS_SQL = f"WITH {NEIGHBOURS_CTE} SELECT id, n_neighbours FROM vertices"


def suspicious_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users and sellers for signs of bots, self-dealing, buying rings and bait pricing."""
    events = read_stored_events(spark, data_dir)
    edges = read_stored_edges(spark, data_dir)
    return suspicion.suspicious_accounts(events, edges)


def predicted_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on moderator reviews, and predict a verdict for every audited account."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("audit_events", "account_reviews")
    )
    return verdicts.predict_verdicts(*tables)
