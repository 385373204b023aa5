"""Asking prices: how they change, which are implausible, and which have dropped."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaargraph.functions.values import explode_rows, has_valid_price, all_not_null
from bazaargraph.operators.events import timed_events
from bazaargraph.operators.joins import lookup_join
from bazaargraph.operators.ordering import lower_median, with_slices
from bazaargraph.operators.sales import filter_purchases
from bazaargraph.schema import INTENT, LIKE
from bazaargraph.sources.scratch import materialize

OFFER_KEYS = ("seller_id", "product_id")
QUOTE_ORDER = ("event_time", "file_id")


def get_price_quotes(events: DataFrame) -> DataFrame:
    """The timed events that state a usable price for a seller's product."""
    return timed_events(events.filter(has_valid_price()), *OFFER_KEYS)


def _compute_price_runs(events: DataFrame) -> DataFrame:
    """The runs of equal prices within each slice of the ordered quotes, numbered per offer."""
    order = [*OFFER_KEYS, *QUOTE_ORDER]
    in_slice = Window.partitionBy(*OFFER_KEYS, "slice").orderBy(*QUOTE_ORDER)
    return (
        with_slices(get_price_quotes(events).select(*order, "price"), order)
        .withColumn(
            "changed", ~F.col("price").eqNullSafe(F.lag("price").over(in_slice))
        )
        .withColumn("run", F.count_if("changed").over(in_slice))
        .groupBy(*OFFER_KEYS, "slice", "run", "price")
        .agg(F.min("event_time").alias("start"), F.count("*").alias("n_events"))
    )


def _compute_version_offsets(runs: DataFrame) -> DataFrame:
    """What to add to the run numbers of a slice that continues an offer from earlier slices."""
    slices = Window.partitionBy(*OFFER_KEYS).orderBy("slice")
    continues = (
        F.col("first_price").eqNullSafe(F.lag("last_price").over(slices)).cast("long")
    )
    return (
        runs.groupBy(*OFFER_KEYS, "slice")
        .agg(
            F.max("run").alias("n_runs"),
            F.min_by("price", "run").alias("first_price"),
            F.max_by("price", "run").alias("last_price"),
        )
        .withColumn("n_new", F.col("n_runs") - continues)
        .withColumn("offset", F.sum("n_new").over(slices) - F.col("n_runs"))
        .filter(F.col("offset") > 0)
        .select(*OFFER_KEYS, "slice", "offset")
    )


def build_price_history(events: DataFrame) -> DataFrame:
    """The periods in which an offer kept one price, numbered from 1; the last has no ``valid_to``.

    Runs of equal prices are found within slices of the ordered quotes and then joined across the
    cuts, so that no task has to sort all quotes of a busy offer.
    """
    runs = materialize(_compute_price_runs(events))
    # Only one offer can lie across each cut, so there are fewer offsets than slices.
    offsets = F.broadcast(_compute_version_offsets(runs))
    version = F.col("run") + F.coalesce("offset", F.lit(0))
    # Each run belongs to its own version and tells the one before when it ended.
    roles = explode_rows(
        {"version": version, "own": F.lit(True)},
        {"version": version - 1, "own": F.lit(False)},
    )
    own = F.col("own")
    return (
        lookup_join(runs, offsets, [*OFFER_KEYS, "slice"], "left")
        .select(*OFFER_KEYS, "price", "start", "n_events", roles)
        .groupBy(*OFFER_KEYS, "version")
        .agg(
            F.min(F.when(own, F.col("price"))).alias("price"),
            F.min(F.when(own, F.col("start"))).alias("valid_from"),
            F.min(F.when(~own, F.col("start"))).alias("valid_to"),
            F.sum(F.when(own, F.col("n_events"))).alias("n_events"),
        )
        .filter(F.col("version") > 0)
    )


def price_outliers(events: DataFrame, factor: float = 10.0) -> DataFrame:
    """The events priced over ``factor`` times above or below their category's exact median."""
    priced = events.filter(all_not_null("product_cat") & has_valid_price())
    # Once stored, the medians have a known size, and the events need no shuffle to meet them.
    medians = materialize(lower_median(priced, "product_cat", "price", "median_price"))
    price = F.col("price")
    median = F.col("median_price")
    direction = F.when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    judged = lookup_join(priced, medians, "product_cat").withColumn(
        "direction", direction
    )
    return judged.filter(all_not_null("direction"))


def find_price_drops(events: DataFrame) -> DataFrame:
    """Offers now cheaper than when a user last liked or wanted them, unless the user has bought."""
    latest_price = F.max_by("price", F.struct(*QUOTE_ORDER))
    current = (
        get_price_quotes(events)
        .groupBy(*OFFER_KEYS)
        .agg(latest_price.alias("current_price"))
    )
    seen = (
        get_price_quotes(
            events.filter(
                all_not_null("user_id") & F.col("action_type").isin(LIKE, INTENT)
            )
        )
        .groupBy("user_id", *OFFER_KEYS)
        .agg(latest_price.alias("seen_price"))
    )
    bought = filter_purchases(events).select("user_id", "product_id").distinct()
    return (
        lookup_join(seen, current, OFFER_KEYS)
        .filter(F.col("current_price") < F.col("seen_price"))
        .join(bought, ["user_id", "product_id"], "left_anti")
        .select("user_id", *OFFER_KEYS, "seen_price", "current_price")
    )
