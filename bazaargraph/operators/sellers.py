"""Seller relationships through shared products: user-seller paths and competing sellers.

When the result contains every pair that shares a product, pair enumeration is unavoidable.
Inputs are deduplicated first, and a tiled join mitigates skew from popular products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaargraph.functions.values import all_not_null, valid_price
from bazaargraph.operators.joins import lookup_join, tiled_join
from bazaargraph.operators.overlap import find_top_k_by_overlap
from bazaargraph.schema import OFFER, PURCHASE, SELLER, USER, USER_ACTIONS, Graph
from bazaargraph.sources.scratch import materialize


def user_seller_paths(graph: Graph) -> DataFrame:
    """Count the connecting and purchased products for each pair of known user and known seller."""
    vertex_type = (
        F.when(F.col("relationship") == OFFER, SELLER).otherwise(USER).alias("type")
    )
    links = (
        graph.edges.filter(
            all_not_null("src", "dst")
            & F.col("relationship").isin(OFFER, *USER_ACTIONS)
        )
        .groupBy(F.col("src").alias("id"), vertex_type, "dst")
        .agg(F.bool_or(F.col("relationship") == PURCHASE).alias("bought"))
    )
    known_vertices = (
        graph.vertices.filter(F.col("type").isin(USER, SELLER))
        .select("id", "type")
        .distinct()
    )
    links = materialize(lookup_join(links, known_vertices, ["id", "type"]))
    users = links.filter(F.col("type") == USER).select(
        F.col("id").alias("user_id"), "dst", "bought"
    )
    sellers = links.filter(F.col("type") == SELLER).select(
        F.col("id").alias("seller_id"), "dst"
    )
    return (
        tiled_join(users, sellers, "dst")
        .groupBy("user_id", "seller_id")
        .agg(F.count("*").alias("n_products"), F.count_if("bought").alias("n_bought"))
    )


def competing_sellers(events: DataFrame) -> DataFrame:
    """Return seller pairs that share products, with Jaccard overlap and price comparison counts."""
    offers = (
        events.filter(all_not_null("seller_id", "product_id"))
        .groupBy("product_id", "seller_id")
        .agg(F.min(valid_price()).alias("price"))
        .transform(materialize)
    )
    offers = materialize(
        lookup_join(offers, offers.groupBy("seller_id").count(), "seller_id")
    )
    left = offers.toDF("product_id", "seller_a", "price_a", "range_a")
    right = offers.toDF("product_id", "seller_b", "price_b", "range_b")
    n_shared = F.count("*")
    return (
        tiled_join(left, right, "product_id")
        .filter(F.col("seller_a") < F.col("seller_b"))
        .groupBy("seller_a", "seller_b")
        .agg(
            n_shared.alias("n_shared"),
            (n_shared / (F.max(F.col("range_a") + F.col("range_b")) - n_shared)).alias(
                "overlap"
            ),
            F.count_if(F.col("price_a") < F.col("price_b")).alias("n_a_cheaper"),
            F.count_if(F.col("price_b") < F.col("price_a")).alias("n_b_cheaper"),
        )
    )


def closest_rivals(events: DataFrame, k: int = 5) -> DataFrame:
    """Return each seller's top ``k`` competitors by relative product overlap, breaking ties by id."""
    offers = events.filter(all_not_null("seller_id", "product_id")).select(
        "seller_id", "product_id"
    )
    competitors = find_top_k_by_overlap(
        materialize(offers.distinct()), k, relative=True
    )
    return competitors.toDF("seller_id", "rank", "rival_id", "n_shared", "overlap")
