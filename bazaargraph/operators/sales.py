"""Sales metrics: purchase funnel, best sellers, seller scorecards and time to first sale."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaargraph.functions.clock import HOUR
from bazaargraph.functions.values import explode_rows, all_not_null, revenue
from bazaargraph.operators.events import timed_events
from bazaargraph.operators.joins import lookup_join
from bazaargraph.operators.ranking import max_by_weight, get_top_k_per_group
from bazaargraph.schema import (
    EVENT_FIELDS,
    INTENT,
    LIKE,
    LINK_KEYS,
    PURCHASE,
    USER_ACTIONS,
)
from bazaargraph.sources.scratch import materialize


def filter_purchases(events: DataFrame) -> DataFrame:
    """Return only the purchase events."""
    return events.filter(F.col("action_type") == PURCHASE)


def _get_funnel_timestamps(funnel_events: DataFrame) -> DataFrame:
    """Return first like, first/last intent and last purchase times per user and liked product."""

    def get_action_time(action: str) -> Column:
        return F.when(F.col("action_type") == action, F.col("event_time"))

    return (
        funnel_events.groupBy(*LINK_KEYS)
        .agg(
            F.min(get_action_time(LIKE)).alias("first_like"),
            F.min(get_action_time(INTENT)).alias("first_intent"),
            F.max(get_action_time(INTENT)).alias("last_intent"),
            F.max(get_action_time(PURCHASE)).alias("last_purchase"),
        )
        .filter(all_not_null("first_like"))
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count users at each stage of the like -> intent -> purchase funnel, per product.

    A user converts if any intent falls between their first like and last purchase, inclusive.
    Checking the first and last intent is enough unless they fall on opposite sides of that
    interval. Only then are the remaining intents checked.
    """
    funnel_events = timed_events(
        events.filter(F.col("action_type").isin(*USER_ACTIONS)), *LINK_KEYS
    )
    timestamps = _get_funnel_timestamps(funnel_events)
    start = F.col("first_like")
    end = F.col("last_purchase")
    first_intent = F.col("first_intent")
    last_intent = F.col("last_intent")
    stage_flags = timestamps.select(
        "product_id",
        F.lit(True).alias("liked"),
        (last_intent >= start).alias("intended"),
        (first_intent.between(start, end) | last_intent.between(start, end)).alias(
            "bought"
        ),
    )
    intents = (
        funnel_events.filter(F.col("action_type") == INTENT)
        .select(*LINK_KEYS, "event_time")
        .distinct()
    )
    fallback_flags = (
        lookup_join(
            intents,
            timestamps.filter((first_intent < start) & (last_intent > end)),
            LINK_KEYS,
        )
        .groupBy(*LINK_KEYS)
        .agg(F.bool_or(F.col("event_time").between(start, end)).alias("bought"))
    )
    return (
        stage_flags.unionByName(fallback_flags, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            *[
                F.count_if(stage).alias(f"n_{stage}")
                for stage in ("liked", "intended", "bought")
            ]
        )
        .withColumn("conversion", F.col("n_bought") / F.col("n_liked"))
    )


def rank_best_selling_products(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products per category by distinct buyer count."""
    buyer_counts = (
        filter_purchases(events)
        .filter(all_not_null(*LINK_KEYS))
        .groupBy("product_cat", "product_id")
        .agg(F.count_distinct("user_id").alias("n_buyers"))
    )
    top_products = get_top_k_per_group(
        buyer_counts, ["product_cat"], [F.desc("n_buyers"), "product_id"], k
    )
    return top_products.select("product_cat", "rank", "product_id", "n_buyers")


def seller_scorecard(events: DataFrame) -> DataFrame:
    """Compute product, user, purchase and buyer counts and revenue per seller.

    Duplicate events are counted once.
    """
    events = events.filter(all_not_null("seller_id"))
    entities = events.select(
        "seller_id",
        explode_rows(
            {"is_user": F.lit(True), "id": "user_id"},
            {"is_user": F.lit(False), "id": "product_id"},
        ),
        F.lit(0).alias("n_purchases"),
        F.lit(0.0).alias("revenue"),
    )
    # Duplicates do not affect distinct counts, so only purchases are deduplicated on all fields.
    sales = filter_purchases(events).select(*EVENT_FIELDS).distinct()
    entity_totals = (
        entities.union(
            sales.select("seller_id", F.lit(True), "user_id", F.lit(1), revenue())
        )
        .groupBy("seller_id", "is_user", "id")
        .agg(
            F.sum("n_purchases").alias("n_purchases"), F.sum("revenue").alias("revenue")
        )
    )
    is_user = F.col("is_user") & all_not_null("id")
    return entity_totals.groupBy("seller_id").agg(
        F.count_if(~F.col("is_user") & all_not_null("id")).alias("n_products"),
        F.count_if(is_user).alias("n_users"),
        F.sum("n_purchases").alias("n_purchases"),
        F.count_if(is_user & (F.col("n_purchases") >= 1)).alias("n_buyers"),
        F.count_if(is_user & (F.col("n_purchases") >= 2)).alias("n_repeat_buyers"),
        F.sum("revenue").alias("revenue"),
    )


def time_to_first_sale(events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of time to first sale per category, in whole hours.

    Each product is timed from its first event and assigned to its most frequent category. Unsold
    products are right-censored at the latest event across all products.
    """
    event_micros = F.unix_micros("event_time")
    products = materialize(
        timed_events(events, "product_id")
        .groupBy("product_id", "product_cat")
        .agg(
            F.count("product_cat").alias("n_stated"),
            F.min(event_micros).alias("first"),
            F.max(event_micros).alias("last"),
            F.min(F.when(F.col("action_type") == PURCHASE, event_micros)).alias("sold"),
        )
        .groupBy("product_id")
        .agg(
            max_by_weight("product_cat", "n_stated").alias("product_cat"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min("sold").alias("sold"),
        )
    )
    (censor_time,) = products.agg(F.max("last")).first()
    hours = F.call_function(
        "div", F.coalesce("sold", F.lit(censor_time)) - F.col("first"), F.lit(HOUR)
    )
    # Each window partition has only one row per distinct wait_hours value.
    category_window = Window.partitionBy("product_cat")
    n_at_risk = F.sum(F.col("n_sold") + F.col("n_unsold"))
    survival = F.product(1 - F.col("n_sold") / F.col("n_at_risk"))
    return (
        products.groupBy("product_cat", hours.alias("wait_hours"))
        .agg(
            F.count("sold").alias("n_sold"),
            F.count_if(F.isnull("sold")).alias("n_unsold"),
        )
        .withColumn(
            "n_at_risk", n_at_risk.over(category_window.orderBy(F.desc("wait_hours")))
        )
        .withColumn("survival", survival.over(category_window.orderBy("wait_hours")))
    )
