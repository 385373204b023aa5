"""Predict the probability that a user's first intent to buy a product converts to a purchase."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaargraph.functions.clock import DAY, period_index
from bazaargraph.functions.values import explode_rows, valid_price
from bazaargraph.operators.events import timed_events
from bazaargraph.operators.joins import lookup_join
from bazaargraph.operators.sales import filter_purchases
from bazaargraph.operators.timelines import CONVERSION_WINDOW
from bazaargraph.schema import INTENT, LINK_KEYS
from bazaargraph.sources.scratch import materialize

# Keys for the conversion history features, and the pseudo-count that smooths them to the base rate.
_HISTORY_KEYS = ("user_id", "product_id", "product_cat")
_PRIOR_OUTCOMES = 10


def _label_available_at(window_micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros("intent_time") + window_micros)


def first_intents(
    events: DataFrame, window_micros: int = CONVERSION_WINDOW
) -> DataFrame:
    """Return the first intent per user and product, labelled with whether it converted.

    ``bought`` is true if a purchase followed within ``window_micros`` of the intent.
    """
    intent_struct = F.struct(
        F.col("event_time").alias("intent_time"),
        "file_id",
        "product_cat",
        valid_price().alias("price"),
    )
    intents = materialize(
        timed_events(events.filter(F.col("action_type") == INTENT), *LINK_KEYS)
        .groupBy(*LINK_KEYS)
        .agg(F.min(intent_struct).alias("first"))
        .select(*LINK_KEYS, "first.*")
    )
    purchases = (
        timed_events(filter_purchases(events), *LINK_KEYS)
        .select(*LINK_KEYS, "event_time")
        .distinct()
    )
    conversions = (
        lookup_join(purchases, intents.select(*LINK_KEYS, "intent_time"), LINK_KEYS)
        .filter(
            F.col("event_time").between(
                F.col("intent_time"), _label_available_at(window_micros)
            )
        )
        .select(*LINK_KEYS, F.lit(True).alias("bought"))
        .distinct()
    )
    return intents.join(conversions, LINK_KEYS, "left").fillna({"bought": False})


def _historical_lift(
    examples: DataFrame, key: str, base_rate: float, window_micros: int
) -> DataFrame:
    """Compute the smoothed conversion rate minus ``base_rate`` for each key and day.

    Only labels that became available on earlier days are used.
    """
    entries = explode_rows(
        {"day": "day", "outcome": F.lit(None).cast("boolean")},
        {
            "day": period_index(_label_available_at(window_micros), DAY) + 1,
            "outcome": "bought",
        },
    )
    running_window = Window.partitionBy(key).orderBy("day")
    n_labelled = F.sum("n_settled").over(running_window)
    n_converted = F.sum("n_bought").over(running_window)
    lift = (n_converted - base_rate * n_labelled) / (n_labelled + _PRIOR_OUTCOMES)
    return (
        examples.select(key, entries)
        .groupBy(key, "day")
        .agg(
            F.count("outcome").alias("n_settled"),
            F.count_if("outcome").alias("n_bought"),
        )
        .select(key, "day", lift.alias(f"{key}_record"))
    )


def _with_features(
    examples: DataFrame, base_rate: float, window_micros: int
) -> DataFrame:
    with_day = features_df = examples.withColumn(
        "day", period_index("intent_time", DAY)
    )
    for key in _HISTORY_KEYS:
        features_df = lookup_join(
            features_df,
            _historical_lift(with_day, key, base_rate, window_micros),
            [key, "day"],
        )
    features = F.array(
        F.coalesce(F.log("price"), F.lit(0.0)),
        F.isnull("price").cast("double"),
        *[f"{key}_record" for key in _HISTORY_KEYS],
    )
    features_df = features_df.select(
        *LINK_KEYS, "intent_time", "bought", features.alias("features")
    )
    return materialize(features_df).withColumn("features", array_to_vector("features"))


def purchase_propensity(
    events: DataFrame, cutoff: datetime, window_micros: int = CONVERSION_WINDOW
) -> DataFrame:
    """Predict the conversion ``probability`` of each first intent at or after ``cutoff``.

    Trains a logistic regression on intents whose conversion window closed before ``cutoff``. The
    features are the listing price and the conversion history of the user, product and category.
    To avoid leakage, no feature uses data from after the intent.
    """
    examples = materialize(first_intents(events, window_micros))
    is_training = _label_available_at(window_micros) < cutoff
    is_scored = F.col("intent_time") >= cutoff
    label = F.col("bought").cast("double")
    base_rate = examples.filter(is_training).agg(F.avg(label)).first()[0]
    if base_rate in (None, 0.0, 1.0):
        scored = examples.filter(is_scored)
        probability = F.lit(0.5 if base_rate is None else base_rate)
    else:
        features_df = _with_features(examples, base_rate, window_micros)
        training_df = features_df.filter(is_training).withColumn("label", label)
        model = LogisticRegression(regParam=0.001, maxIter=30).fit(training_df)
        scored = model.transform(features_df.filter(is_scored))
        probability = vector_to_array("probability")[1]
    return scored.select(
        *LINK_KEYS, "intent_time", "bought", probability.alias("probability")
    )
