"""Market basket analysis over ``links``: distinct ``(user_id, product_id)`` rows.

Enumerating every product pair is quadratic in basket size, so a single bulk buyer could dominate
the cost. These operators avoid that while remaining exact for all users and products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaargraph.functions.values import all_not_null
from bazaargraph.operators.joins import lookup_join, tiled_join
from bazaargraph.operators.overlap import find_top_k_by_overlap
from bazaargraph.operators.ranking import get_top_k_per_group
from bazaargraph.operators.sales import filter_purchases
from bazaargraph.schema import LINK_KEYS
from bazaargraph.sources.scratch import materialize

# A user with more products than this is handled as a bulk user. It affects speed, not results.
BULK_BASKET_THRESHOLD = 100


def user_product_links(events: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs in ``events``, materialized for reuse."""
    return materialize(
        events.filter(all_not_null(*LINK_KEYS)).select(*LINK_KEYS).distinct()
    )


def purchase_links(events: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs from purchase events."""
    return user_product_links(filter_purchases(events))


def _pairs_without_largest(links: DataFrame, bulk_links: DataFrame) -> DataFrame:
    """Count shared users per pair as ``n_listed``, excluding each product's largest bulk user.

    ``aside_a`` and ``aside_b`` hold the excluded links as structs, with basket size first.
    """
    excluded_link = F.max(F.struct("basket", *LINK_KEYS)).alias("aside")
    annotated = lookup_join(
        links, bulk_links.groupBy("product_id").agg(excluded_link), "product_id", "left"
    )
    filtered = annotated.filter(
        ~F.col("user_id").eqNullSafe(F.col("aside.user_id"))
    ).select(*LINK_KEYS, "aside")
    left, right = (
        filtered.toDF("user_id", f"product_{side}", f"aside_{side}") for side in "ab"
    )
    return (
        tiled_join(left, right, "user_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b", "aside_a", "aside_b")
        .agg(F.count("*").alias("n_listed"))
    )


def frequent_pairs(
    links: DataFrame, bulk_threshold: int = BULK_BASKET_THRESHOLD
) -> DataFrame:
    """Return ``(product_a, product_b, n_both)`` for all pairs with at least two shared users.

    Each product's largest bulk user is excluded from the self-join, so a bulk user only generates
    pairs for products shared with a larger one. No pair is lost, because neither product excludes
    the smallest of their shared users. Each count then misses at most one shared user, the smaller
    of the two excluded users, and a single lookup determines whether to add that user back.
    """
    basket_sizes = links.groupBy("user_id").agg(F.count("*").alias("basket"))
    bulk_users = materialize(basket_sizes.filter(F.col("basket") > bulk_threshold))
    bulk_links = materialize(lookup_join(links, bulk_users, "user_id"))
    smaller = F.least("aside_a", "aside_b")
    larger = F.greatest("aside_a", "aside_b")
    lookup_keys = {
        "user_id": F.when(all_not_null("aside_a", "aside_b"), smaller["user_id"]),
        "product_id": larger["product_id"],
    }
    pairs = _pairs_without_largest(links, bulk_links).withColumns(lookup_keys)
    n_both = F.col("n_listed") + all_not_null("basket").cast("long")
    return (
        lookup_join(pairs, bulk_links, LINK_KEYS, "left")
        .select("product_a", "product_b", n_both.alias("n_both"))
        .filter(F.col("n_both") >= 2)
    )


def association_rules(links: DataFrame) -> DataFrame:
    """Return ``frequent_pairs`` with each product's user count, confidence (a -> b) and lift."""
    n_users = links.select("user_id").distinct().count()
    user_counts = links.groupBy("product_id").count()
    pairs = frequent_pairs(links)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, user_counts.toDF(f"product_{side}", f"n_{side}"), f"product_{side}"
        )
    n_both, n_a, n_b = (F.col(name).cast("double") for name in ("n_both", "n_a", "n_b"))
    return pairs.withColumns(
        {"confidence": n_both / n_a, "lift": n_both * n_users / (n_a * n_b)}
    )


def related_products(
    links: DataFrame, k: int = 10, bulk_threshold: int = BULK_BASKET_THRESHOLD
) -> DataFrame:
    """Return each product's top ``k`` related products as ``(product_id, related_id, n_both)``.

    Products are ranked by shared user count, with ties broken by ascending id.
    """
    top_k = find_top_k_by_overlap(
        links.select("product_id", "user_id"), k, bulk_key=bulk_threshold
    )
    return top_k.select("item", "partner", "n_shared").toDF(
        "product_id", "related_id", "n_both"
    )


def top_unseen_products(candidates: DataFrame, links: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` products by total ``score``, excluding pairs in ``links``."""
    # Union the links into the same aggregation with a null score to avoid an anti-join's sort.
    unseen = (
        candidates.unionByName(links.select(*LINK_KEYS), allowMissingColumns=True)
        .groupBy(*LINK_KEYS)
        .agg(
            F.sum("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_linked"),
        )
        .filter(~F.col("is_linked"))
    )
    top_k = get_top_k_per_group(unseen, ["user_id"], [F.desc("score"), "product_id"], k)
    return top_k.select("user_id", "rank", "product_id", "score")


def suggest_products(links: DataFrame, k: int = 5, n_related: int = 10) -> DataFrame:
    """Recommend ``k`` unseen products per user, ranked by co-occurrence with the user's products."""
    related = lookup_join(links, related_products(links, n_related), "product_id")
    candidates = related.select("user_id", "related_id", "n_both").toDF(
        *LINK_KEYS, "score"
    )
    return top_unseen_products(candidates, links, k)
