"""Predict each listing's price and category from the other listings.

Both models are built from integer sums. Subtracting a product's own contribution gives exactly
the model trained without that product, so leave-one-out scoring needs only a single fit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaargraph.functions.values import (
    explode_rows,
    has_valid_price,
    all_not_null,
    valid_price,
)
from bazaargraph.operators.joins import lookup_join
from bazaargraph.operators.ordering import lower_median
from bazaargraph.operators.ranking import max_by_weight, get_mode_per_key
from bazaargraph.session import estimate_partitions
from bazaargraph.sources.scratch import materialize

# Log prices and votes are summed as fixed-point integers with six decimal places.
_FIXED_POINT_SCALE = 1_000_000
# Peer groups from broadest to narrowest, each with the broader estimate's weight in products.
_PEER_GROUPS = ((("product_cat",), 1), (("product_cat", "seller_id"), 20))

# Vote weight for each feature type.
_FEATURE_WEIGHTS = {"seller": 3.0, "user": 1.0, "price": 2.0}


def price_estimates(events: DataFrame) -> DataFrame:
    """Return each priced product's median ``actual_price`` and leave-one-out ``estimated_price``.

    The estimate uses hierarchical shrinkage. It starts at the global mean log price and moves
    towards the category mean, then the seller's mean within that category, weighted by group size.
    """
    product_events = events.filter(all_not_null("product_id"))
    products = lower_median(
        product_events.filter(has_valid_price()), "product_id", "price", "actual_price"
    )
    for attribute in ("product_cat", "seller_id"):
        products = products.join(
            get_mode_per_key(product_events, "product_id", attribute), "product_id"
        )
    own_log_price = F.col("log_price")
    log_price = (F.log("actual_price") * _FIXED_POINT_SCALE).cast("long")
    products = materialize(products.withColumn("log_price", log_price))
    n_products, total = products.agg(F.count("*"), F.sum(own_log_price)).first()

    estimate = (
        (total - own_log_price) / (n_products - 1) if n_products > 1 else own_log_price
    )
    scored = products.withColumn("estimate", estimate)
    for keys, prior_weight in _PEER_GROUPS:
        group_stats = products.groupBy(*keys).agg(
            F.count("*").alias("n"), F.sum(own_log_price).alias("total")
        )
        smoothed = (
            F.col("total") - own_log_price + prior_weight * F.col("estimate")
        ) / (F.col("n") - 1 + prior_weight)
        scored = (
            lookup_join(scored, group_stats, keys)
            .withColumn("estimate", smoothed)
            .drop("n", "total")
        )
    estimated_price = F.exp(F.col("estimate") / _FIXED_POINT_SCALE).alias(
        "estimated_price"
    )
    return scored.select("product_id", "actual_price", estimated_price)


def _product_features(events: DataFrame) -> DataFrame:
    """Return distinct seller, user and price bucket features as ``(product_id, kind, clue)``."""
    features = {
        "seller": F.col("seller_id"),
        "user": F.col("user_id"),
        "price": F.floor(2 * F.log(valid_price())).cast("string"),
    }
    rows = explode_rows(
        *[{"kind": F.lit(kind), "clue": value} for kind, value in features.items()]
    )
    return events.select("product_id", rows).filter(all_not_null("clue")).distinct()


def _category_counts_by_feature(features: DataFrame, n_partitions: int) -> DataFrame:
    """Count labelled products per feature, overall (``total``) and by category (``tally``)."""
    labelled = features.filter(all_not_null("stated_category"))
    counts = labelled.groupBy(
        "kind", "clue", F.col("stated_category").alias("category")
    ).count()
    # The collected list is bounded by the number of categories.
    category_counts = F.collect_list(F.struct("category", "count")).alias("tally")
    repartitioned = counts.repartition(n_partitions, "kind", "clue")
    return repartitioned.groupBy("kind", "clue").agg(
        F.sum("count").alias("total"), category_counts
    )


def _predict_by_vote(features: DataFrame) -> DataFrame:
    """Predict each product's category by weighted vote, excluding its own label from the counts."""
    votes = F.col("count") - F.col("category").eqNullSafe(
        F.col("stated_category")
    ).cast("long")
    total_votes = F.col("total") - all_not_null("stated_category").cast("long")
    weight = F.coalesce(
        *[F.when(F.col("kind") == kind, w) for kind, w in _FEATURE_WEIGHTS.items()]
    )
    support = (_FIXED_POINT_SCALE * weight * votes / (total_votes + 1)).cast("long")
    n_partitions = estimate_partitions(features)
    # Explode the counts after repartitioning by product. Map-side aggregation would merge few rows.
    return (
        lookup_join(
            features,
            _category_counts_by_feature(features, n_partitions),
            ["kind", "clue"],
        )
        .repartition(n_partitions, "product_id")
        .select("product_id", "stated_category", "kind", "total", F.inline("tally"))
        .filter(votes > 0)
        .groupBy("product_id", "category")
        .agg(F.sum(support).alias("support"))
        .groupBy("product_id")
        .agg(max_by_weight("category", "support").alias("elected"))
    )


def _leave_one_out_mode(products: DataFrame) -> Column:
    """Return the most frequent ``stated_category`` in ``products``, excluding the current row."""
    counts = (
        products.filter(all_not_null("stated_category"))
        .groupBy("stated_category")
        .count()
    )
    top_two = counts.orderBy(F.desc("count"), "stated_category").take(2)
    (first, n_first), (second, n_second), *_ = [*top_two, (None, 0), (None, 0)]
    margin = n_first - 1 - n_second
    remains_mode = margin > 0 or (margin == 0 and second is not None and first < second)
    adjusted_mode = F.lit(first if remains_mode else second).cast("string")
    return F.when(F.col("stated_category") == first, adjusted_mode).otherwise(first)


def category_predictions(events: DataFrame) -> DataFrame:
    """Return each product's most frequent ``stated_category`` and its ``predicted_category``.

    The prediction is a weighted vote over other products that share a seller, user or price bucket.
    Products with no votes fall back to the most frequent category among all other products.
    """
    product_events = events.filter(all_not_null("product_id"))
    stated_categories = get_mode_per_key(product_events, "product_id", "product_cat")
    products = materialize(stated_categories.toDF("product_id", "stated_category"))
    features = materialize(
        lookup_join(_product_features(product_events), products, "product_id")
    )
    predicted = F.coalesce("elected", _leave_one_out_mode(products)).alias(
        "predicted_category"
    )
    return products.join(_predict_by_vote(features), "product_id", "left").select(
        *products.columns, predicted
    )
