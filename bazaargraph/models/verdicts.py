"""Predict moderation verdicts with a classifier trained on reviewed accounts."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaargraph.functions.values import explode_rows, all_not_null
from bazaargraph.operators.adjacency import symmetrize_pairs
from bazaargraph.operators.moderation import (
    BANNING_VERDICTS,
    buying_partners,
    latest_verdicts,
)
from bazaargraph.operators.ordering import with_row_number
from bazaargraph.operators.timelines import count_user_events_by_timestamp
from bazaargraph.schema import PURCHASE, SELLER, USER
from bazaargraph.sources.scratch import materialize

VERDICTS = ("clear", *BANNING_VERDICTS)

_FEATURES = (
    "n_products",
    "n_purchases",
    "n_with_one",
    "n_repeats",
    "n_beats",
    "n_partners",
)

# Two consecutive inter-event intervals are regular if they differ by less than this fraction.
_INTERVAL_TOLERANCE = 0.15

# Reviewed accounts are hashed into this many folds, one of which is held out from training.
_FOLDS = 5

_ACCOUNT_KEYS = ["id", "type"]


def _transaction_features(events: DataFrame) -> DataFrame:
    """Count products and purchases per account, plus max purchases and repeats per counterparty."""
    roles = explode_rows(
        {"id": "user_id", "type": F.lit(USER), "other": "seller_id"},
        {"id": "seller_id", "type": F.lit(SELLER), "other": "user_id"},
    )
    # Deduplicate redelivered purchases, which have the same timestamp.
    n_purchases = F.count_distinct(
        F.when(F.col("action_type") == PURCHASE, F.col("timestamp"))
    )
    return (
        events.groupBy("user_id", "seller_id", "product_id")
        .agg(n_purchases.alias("n"))
        .select(roles, "n")
        .filter(all_not_null("id"))
        .groupBy(*_ACCOUNT_KEYS, "other")
        .agg(
            F.count("*").alias("n_products"),
            F.sum("n").alias("n"),
            F.sum(F.greatest(F.col("n") - 1, F.lit(0))).alias("n_repeats"),
        )
        .groupBy(*_ACCOUNT_KEYS)
        .agg(
            F.sum("n_products").alias("n_products"),
            F.sum("n").alias("n_purchases"),
            F.max("n").alias("n_with_one"),
            F.max("n_repeats").alias("n_repeats"),
        )
    )


def _count_regular_intervals(events: DataFrame) -> DataFrame:
    """Count each user's evenly spaced triples of consecutive event times."""
    numbered = with_row_number(
        count_user_events_by_timestamp(events), ["user_id"], ["event_time"], "position"
    )
    position = F.col("position")
    micros = F.unix_micros("event_time")
    first, middle, last = (F.get("times", i) for i in range(3))
    is_regular = F.abs(first - 2 * middle + last) < _INTERVAL_TOLERANCE * (
        last - middle
    )
    return (
        numbered.withColumn("trio", F.explode(F.sequence(position - 2, position)))
        .groupBy("user_id", "trio")
        .agg(F.sort_array(F.collect_list(micros)).alias("times"))
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.count_if(is_regular).alias("n_beats"))
    )


def account_features(events: DataFrame) -> DataFrame:
    """Compute count features for each user and seller in ``events``."""
    partners = (
        symmetrize_pairs(buying_partners(events))
        .groupBy("id")
        .count()
        .toDF("id", "n_partners")
    )
    features = _transaction_features(events)
    for counts in (_count_regular_intervals(events), partners):
        features = features.join(
            counts.withColumn("type", F.lit(USER)), _ACCOUNT_KEYS, "left"
        )
    return features.fillna(0, _FEATURES)


def predict_verdicts(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each account's latest ``verdict``, ``predicted`` verdict and violation ``risk``.

    Fits a multinomial logistic regression on log-transformed ``account_features``. Reviews of
    ``held_out`` accounts are excluded from training, so they can be used for evaluation.
    Predictions are null if the training set has fewer than two classes.
    """
    label = F.array_position(F.lit(list(VERDICTS)), F.col("verdict")) - 1
    accounts = materialize(
        account_features(events)
        .join(latest_verdicts(reviews), _ACCOUNT_KEYS, "left")
        .withColumns(
            {"label": label, "held_out": F.pmod(F.xxhash64("id"), F.lit(_FOLDS)) == 0}
        )
    )
    features = F.array(
        (F.col("type") == SELLER).cast("double"), *map(F.log1p, _FEATURES)
    )
    accounts = accounts.withColumn("features", array_to_vector(features))
    training = accounts.filter(~F.col("held_out") & (F.col("label") >= 0))
    predicted = F.lit(None).cast("string")
    risk = F.lit(None).cast("double")
    if training.select("label").distinct().count() > 1:
        model = LogisticRegression(
            family="multinomial", regParam=0.001, maxIter=30
        ).fit(training)
        accounts = model.transform(accounts)
        predicted = F.get(F.lit(list(VERDICTS)), F.col("prediction").cast("int"))
        risk = 1 - vector_to_array("probability")[0]
    return accounts.select(
        *_ACCOUNT_KEYS,
        "verdict",
        "held_out",
        predicted.alias("predicted"),
        risk.alias("risk")
    )
