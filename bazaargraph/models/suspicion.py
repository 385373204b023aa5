"""Risk scores for a review queue of accounts with anomalous behaviour.

Each signal has a strength from 0 (normal) to 1 (highly anomalous). Signals are combined as
independent probabilities, so either one strong signal or several weak ones produce a high score.
"""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaargraph.functions.values import explode_rows, has_valid_price, all_not_null
from bazaargraph.operators.baskets import user_product_links
from bazaargraph.operators.graph import offer_edges
from bazaargraph.operators.joins import lookup_join
from bazaargraph.operators.similarity import find_similar_products
from bazaargraph.operators.timelines import (
    detect_rate_alerts,
    count_user_events_by_timestamp,
)
from bazaargraph.schema import EDGE_FIELDS, LINK_KEYS, OFFER, PURCHASE, SELLER, USER
from bazaargraph.sources.scratch import materialize

# Each weight is the score that the signal produces on its own at full strength.
SIGNAL_WEIGHTS = {
    "bursts": 0.9,
    "never_buys": 0.6,
    "self_dealing": 0.8,
    "buying_ring": 0.7,
    "bait_prices": 0.5,
}

# Minimum number of accounts in a buying ring.
_RING_MEMBERS = 4


def _signal_row(
    id_col: str, role: str, name: str, value: Column, *, ordinary: float, blatant: float
) -> dict[str, Column | str]:
    """Build a signal row, scaling ``value`` to a strength from 0 (``ordinary``) to 1 (``blatant``)."""
    scaled = (value - ordinary) / (blatant - ordinary)
    strength = F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))
    return {
        "id": id_col,
        "role": F.lit(role),
        "signal": F.lit(name),
        "strength": strength,
    }


def _burst_signals(events: DataFrame) -> DataFrame:
    """Score users by their peak event count in a 30-second window."""
    peaks = detect_rate_alerts(count_user_events_by_timestamp(events), limit=7)
    signal = _signal_row(
        "user_id", USER, "bursts", F.col("peak_load"), ordinary=6, blatant=20
    )
    return peaks.select(explode_rows(signal))


def _browsing_signals(interactions: DataFrame) -> DataFrame:
    """Score users by the number of distinct products they interact with per purchase."""
    browse_ratio = (F.count_distinct("product_id") / (F.sum("n_purchases") + 1)).alias(
        "ratio"
    )
    users = interactions.groupBy("user_id").agg(browse_ratio)
    signal = _signal_row(
        "user_id", USER, "never_buys", F.col("ratio"), ordinary=20, blatant=100
    )
    return users.select(explode_rows(signal))


def _self_dealing_signals(interactions: DataFrame, edges: DataFrame) -> DataFrame:
    """Score sellers by activity on their own current or past products, weighting purchases most."""
    offers = (
        offer_edges(interactions)
        .union(edges.select(*EDGE_FIELDS))
        .filter(all_not_null("src", "dst"))
    )
    listings = (
        offers.filter(F.col("relationship") == OFFER)
        .select("src", "dst")
        .toDF(*LINK_KEYS)
        .distinct()
    )
    weight = F.sum(F.col("n_events") + 2 * F.col("n_purchases")).alias("weight")
    # Restrict to actual sellers: in the history, a user event with the offer label looks like an offer.
    sellers = interactions.select(F.col("seller_id").alias("user_id")).distinct()
    accounts = (
        lookup_join(interactions, listings, LINK_KEYS)
        .groupBy("user_id")
        .agg(weight)
        .join(sellers, "user_id")
    )
    signals = [
        _signal_row(
            "user_id", role, "self_dealing", F.col("weight"), ordinary=0, blatant=5
        )
        for role in (USER, SELLER)
    ]
    return accounts.select(explode_rows(*signals))


def _buying_ring_signals(interactions: DataFrame) -> DataFrame:
    """Score users by purchased products with near-identical buyers, and sellers by sales to them.

    Having bestsellers in common is not evidence of a ring, since they have many other buyers.
    """
    links = user_product_links(interactions.filter(F.col("n_purchases") > 0))
    similar_pairs = find_similar_products(links, min_shared=_RING_MEMBERS)
    ring_products = similar_pairs.select(
        F.explode(F.array("product_a", "product_b")).alias("product_id")
    )
    members = (
        lookup_join(links, ring_products.distinct(), "product_id")
        .groupBy("user_id")
        .count()
    )
    signal = _signal_row(
        "user_id", USER, "buying_ring", F.col("count"), ordinary=2, blatant=6
    )
    buyers = materialize(members.select(explode_rows(signal)))
    sales = interactions.filter(F.col("n_purchases") > 0).withColumnRenamed(
        "user_id", "id"
    )
    share = F.sum(F.col("n_purchases") * F.col("strength")) / (F.sum("n_purchases") + 5)
    sellers = (
        lookup_join(sales, buyers, "id", "left")
        .groupBy("seller_id")
        .agg(share.alias("share"))
    )
    signal = _signal_row(
        "seller_id", SELLER, "buying_ring", F.col("share"), ordinary=0.2, blatant=0.7
    )
    return buyers.union(sellers.select(explode_rows(signal)))


def _bait_price_signals(events: DataFrame) -> DataFrame:
    """Score sellers by the fraction of their prices that are below 10% of the category median."""
    priced_events = events.filter(all_not_null("product_cat") & has_valid_price())
    median = F.percentile_approx("price", 0.5).alias("median")
    medians = materialize(priced_events.groupBy("product_cat").agg(median))
    is_bait = has_valid_price() & (10 * F.col("price") < F.col("median"))
    share = (F.count_if(is_bait) / (F.count_if(has_valid_price()) + 3)).alias("share")
    sellers = (
        lookup_join(events, medians, "product_cat", "left")
        .groupBy("seller_id")
        .agg(share)
    )
    signal = _signal_row(
        "seller_id", SELLER, "bait_prices", F.col("share"), ordinary=0.1, blatant=0.6
    )
    return sellers.select(explode_rows(signal))


def suspicious_accounts(events: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``score``, ``reasons`` and signal strengths of each user and seller in ``events``.

    ``edges`` is the graph history, which supplies offers that no longer appear in the events.
    """
    interactions = materialize(
        events.groupBy("user_id", "product_id", "seller_id").agg(
            F.count("*").alias("n_events"),
            F.count_if(F.col("action_type") == PURCHASE).alias("n_purchases"),
        )
    )
    signals = [
        _burst_signals(events),
        _browsing_signals(interactions),
        _self_dealing_signals(interactions, edges),
        _buying_ring_signals(interactions),
        _bait_price_signals(events),
    ]
    accounts = (
        reduce(DataFrame.union, signals)
        .filter(all_not_null("id"))
        .groupBy("id", "role")
        .agg(
            *[
                F.max(
                    F.when(F.col("signal") == name, F.col("strength")).otherwise(0.0)
                ).alias(name)
                for name in SIGNAL_WEIGHTS
            ]
        )
    )
    benign_prob = reduce(
        mul, [1 - weight * F.col(name) for name, weight in SIGNAL_WEIGHTS.items()]
    )
    reasons = F.concat_ws(
        ",", *[F.when(F.col(name) > 0, name) for name in SIGNAL_WEIGHTS]
    )
    return accounts.select(
        "id",
        "role",
        (1 - benign_prob).alias("score"),
        reasons.alias("reasons"),
        *SIGNAL_WEIGHTS
    )
