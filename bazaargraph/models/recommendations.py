"""Recommendations based on clusters of products that the same users interact with.

Clusters (the ``taste`` column) are found by label propagation over all user-product links. A user's
score for a product is the greater of the product's share of all links, and the user's affinity for
its cluster times its share of that cluster's links. Affinity is the fraction of the user's history
in the cluster. All users therefore rank a cluster's products in the same order, so each user's
exact top k can be found without scoring every product.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaargraph.operators.baskets import top_unseen_products
from bazaargraph.operators.events import timed_events
from bazaargraph.operators.joins import lookup_join
from bazaargraph.operators.ordering import with_row_number
from bazaargraph.operators.structure import propagate_labels
from bazaargraph.schema import LINK_KEYS
from bazaargraph.sources.scratch import materialize

# Pseudo-count added to each cluster's link total to down-weight very small clusters.
_TASTE_PRIOR = 10
# Vote weights are fixed-point integers, so their sums do not depend on row order.
_UNITS = 1_000_000

# Page size of the product rankings, and number of links per replica of a cluster's first page.
# Both affect performance only, not results.
PAGE_PLACES = 32
LINKS_PER_COPY = 20_000


def _weighted_votes(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(id, neighbour, weight)``, weighted by the inverse square root of source degree."""
    with_degree = lookup_join(links, links.groupBy(src_col).count(), src_col)
    weight = F.ceil(_UNITS / F.sqrt("count"))
    return with_degree.select(src_col, dst_col, weight).toDF(
        "id", "neighbour", "weight"
    )


def _rank_products_by_cluster(links: DataFrame, iterations: int) -> DataFrame:
    """Return each product's rank (``place``) and link ``share`` within its cluster (``taste``).

    Rows with a null ``taste`` hold the global ranking. ``total`` is the cluster's link count.
    """
    votes = _weighted_votes(links, *LINK_KEYS), _weighted_votes(
        links, *reversed(LINK_KEYS)
    )
    _, clusters = propagate_labels(*map(materialize, votes), iterations)
    cluster_and_global = F.explode(F.array("community", F.lit(None))).alias("taste")
    popularity = links.groupBy("product_id").agg(F.count("*").alias("audience"))
    products = materialize(
        popularity.join(clusters, F.col("product_id") == F.col("id")).drop("id")
    )
    products = products.select("product_id", "audience", cluster_and_global)
    ranked = with_row_number(
        products, ["taste"], [-F.col("audience"), "product_id"], "place"
    )
    totals = products.groupBy("taste").agg(F.sum("audience").alias("total"))
    share = (F.col("audience") / (F.col("total") + _TASTE_PRIOR)).alias("share")
    return lookup_join(ranked, totals, "taste").select(
        "taste", "total", "place", "product_id", share
    )


def _user_cluster_affinities(
    links: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Return each user's cluster affinities (``leaning``) and the bounds for pruning candidates.

    A user who has seen n products in a cluster has at least ``k`` unseen among its top n + k. That
    rank (``depth``) is therefore the last one to scan, and its score is a lower bound for the
    user's top ``k`` across all clusters. ``bar`` is the user's highest such bound.
    """
    user_history = lookup_join(links, rankings, "product_id")
    seen_counts = user_history.groupBy("user_id", "taste", "total").agg(
        F.count("*").alias("n_seen")
    )
    affinity = F.when(F.isnull("taste"), 1.0).otherwise(
        F.col("n_seen") / (F.col("count") + 1)
    )
    affinities = lookup_join(seen_counts, links.groupBy("user_id").count(), "user_id")
    affinities = affinities.withColumns(
        {"leaning": affinity, "depth": F.col("n_seen") + k}
    )
    shares = rankings.select("taste", F.col("place").alias("depth"), "share")
    at_max_rank = materialize(
        lookup_join(affinities, shares, ["taste", "depth"], "left")
    )
    score_threshold = F.coalesce(
        F.max(F.col("leaning") * F.col("share")), F.lit(0.0)
    ).alias("bar")
    return lookup_join(
        at_max_rank.drop("share"),
        at_max_rank.groupBy("user_id").agg(score_threshold),
        "user_id",
    )


def _candidates(links: DataFrame, rankings: DataFrame, k: int) -> DataFrame:
    """Return scored candidates guaranteed to include each user's top ``k`` unseen products.

    Users are joined to whole pages of a ranking, which are only exploded after the join. Popular
    pages are replicated and the join key is salted to reduce skew.
    """
    page, max_rank = F.col("page"), F.col("depth")
    n_replicas = F.ceil(F.col("total") / (page + 1) / LINKS_PER_COPY)
    pages = (
        rankings.groupBy(
            "taste", "total", F.floor((F.col("place") - 1) / PAGE_PLACES).alias("page")
        )
        .agg(F.collect_list(F.struct("place", "product_id", "share")).alias("places"))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .drop("total")
    )
    user_pages = (
        _user_cluster_affinities(links, rankings, k)
        .withColumn(
            "page",
            F.explode(F.sequence(F.lit(0), F.floor((max_rank - 1) / PAGE_PLACES))),
        )
        .withColumn("copy", F.pmod(F.xxhash64("user_id"), n_replicas))
    )
    score = F.col("leaning") * F.col("share")
    return (
        lookup_join(user_pages, pages, ["taste", "page", "copy"])
        .select("user_id", "leaning", "depth", "bar", F.inline("places"))
        .filter((F.col("place") <= max_rank) & (score >= F.col("bar")))
        .groupBy(*LINK_KEYS)
        .agg(F.max(score).alias("score"))
    )


def recommend(
    events: DataFrame, cutoff: datetime, k: int = 10, iterations: int = 5
) -> DataFrame:
    """Return each user's top ``k`` products, excluding any they interacted with before ``cutoff``.

    Links are not sampled or capped. Training and scoring are both linear in the number of links,
    regardless of how many belong to a single user.
    """
    training_events = timed_events(events, *LINK_KEYS).filter(
        F.col("event_time") < cutoff
    )
    links = materialize(training_events.select(*LINK_KEYS).distinct())
    return top_unseen_products(
        _candidates(
            links, materialize(_rank_products_by_cluster(links, iterations)), k
        ),
        links,
        k,
    )
