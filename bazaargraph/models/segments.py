"""Segment users by their like, intent and purchase counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaargraph.functions.values import all_not_null
from bazaargraph.schema import INTENT, LIKE, PURCHASE
from bazaargraph.sources.scratch import materialize

_ACTION_COUNT_COLUMNS = {"n_likes": LIKE, "n_intents": INTENT, "n_purchases": PURCHASE}


def _with_features(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, _ACTION_COUNT_COLUMNS)))
    )


def user_segments(events: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's action counts and ``segment``, using k-means on log-transformed counts.

    Many users have identical counts, so the model is fitted on the distinct points, each weighted
    by its number of users.
    """
    count_exprs = [
        F.count_if(F.col("action_type") == action).alias(name)
        for name, action in _ACTION_COUNT_COLUMNS.items()
    ]
    user_counts = materialize(
        events.filter(all_not_null("user_id")).groupBy("user_id").agg(*count_exprs)
    )
    points = _with_features(
        materialize(
            user_counts.groupBy(*_ACTION_COUNT_COLUMNS)
            .count()
            .orderBy(*_ACTION_COUNT_COLUMNS)
        )
    )
    if points.isEmpty():
        return user_counts.withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=k, weightCol="count", predictionCol="segment", maxIter=50, tol=0.002
    )
    return (
        kmeans.setSeed(seed)
        .fit(points)
        .transform(_with_features(user_counts))
        .drop("features")
    )
