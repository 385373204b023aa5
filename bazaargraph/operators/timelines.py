"""Patterns in the timing of one user's events: visits, bursts, and intents that end in a purchase.

Each pattern starts from an aggregate of the events. Aggregates of separate batches can be put
together and give the same answer as one batch, which is what the streaming jobs rely on.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaargraph.functions.clock import HOUR, MINUTE, SECOND, period_index
from bazaargraph.operators.events import timed_events
from bazaargraph.operators.joins import lookup_join
from bazaargraph.operators.ordering import with_rolling_sum
from bazaargraph.schema import INTENT, LINK_KEYS, PURCHASE
from bazaargraph.sources.scratch import materialize

# The longest pause within a visit.
SESSION_GAP = 30 * MINUTE
# How long an intent waits for its purchase.
CONVERSION_WINDOW = 1 * HOUR
# A user with this many events inside this span is acting faster than a person would.
BURST_EVENTS = 10
BURST_WINDOW = 30 * SECOND


def aggregate_session_slots(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Events per user, product and ``slot``. A slot lasts one gap, so it lies within one visit."""
    return (
        timed_events(events, "user_id")
        .groupBy("user_id", period_index("event_time", gap).alias("slot"), "product_id")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("n_events"),
            F.count_if(F.col("action_type") == PURCHASE).alias("n_purchases"),
        )
    )


def sessionize(pieces: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Chain ``visit_pieces`` into sessions; a pause longer than ``gap`` starts a new one.

    The window runs over a user's slots, whose number the calendar bounds, not over the events.
    """
    by_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first_time") - F.unix_micros(
        F.lag("last_time").over(by_time)
    )
    slots = (
        pieces.groupBy("user_id", "slot")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .withColumn(
            "opening", F.when(pause <= gap, None).otherwise(F.col("first_time"))
        )
        .select(
            "user_id", "slot", F.max("opening").over(by_time).alias("session_start")
        )
    )
    return (
        lookup_join(pieces, slots, ["user_id", "slot"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_time").alias("session_end"),
            F.sum("n_events").alias("n_events"),
            F.count_distinct("product_id").alias("n_products"),
            F.sum("n_purchases").alias("n_purchases"),
        )
    )


def get_intents_and_purchases(events: DataFrame) -> DataFrame:
    """The distinct intents and purchases of each user and product."""
    steps = events.filter(F.col("action_type").isin(INTENT, PURCHASE))
    is_purchase = (F.col("action_type") == PURCHASE).alias("is_purchase")
    return (
        timed_events(steps, *LINK_KEYS)
        .select(*LINK_KEYS, "event_time", is_purchase)
        .distinct()
    )


def match_intents_to_purchases(
    steps: DataFrame, patience: int = CONVERSION_WINDOW
) -> DataFrame:
    """Give each intent of ``buying_steps`` the first ``purchase_time`` within ``patience``, if any.

    Time is cut into cells of that length and a purchase is also shown to the cell before its own.
    One pass over each cell then replaces a range join of all intents with all purchases.
    """
    own_cell = period_index("event_time", patience)
    cells = F.sequence(own_cell - F.col("is_purchase").cast("long"), own_cell)
    from_now_on = Window.partitionBy(*LINK_KEYS, "cell").orderBy(F.desc("event_time"))
    next_purchase = F.min(F.when(F.col("is_purchase"), F.col("event_time"))).over(
        from_now_on
    )
    in_time = F.unix_micros("next_purchase") - F.unix_micros("event_time") <= patience
    return (
        steps.withColumn("cell", F.explode(cells))
        .withColumn("next_purchase", next_purchase)
        .filter(~F.col("is_purchase"))
        .groupBy(*LINK_KEYS, "cell", F.col("event_time").alias("intent_time"))
        .agg(F.min(F.when(in_time, F.col("next_purchase"))).alias("purchase_time"))
        .drop("cell")
    )


def count_user_events_by_timestamp(events: DataFrame) -> DataFrame:
    """The number of events of each user at each instant."""
    timed = timed_events(events, "user_id")
    return timed.groupBy("user_id", "event_time").agg(F.count("*").alias("n_events"))


def _filter_burst_candidates(ticks: DataFrame, span: int, limit: int) -> DataFrame:
    """The ticks that may be part of ``limit`` events within one span.

    A span lies in two neighbouring slots of its own length, so one of them holds at least half of
    its events. Those slots are kept with both neighbours: a load that reaches the limit loses no
    tick, and any other can only fall.
    """
    slot = F.col("slot")
    slotted = ticks.withColumn("slot", period_index("event_time", span))
    # Once stored, the slots have a known size, so the ticks are not shuffled to meet just a few.
    wanted = materialize(
        slotted.groupBy("user_id", slot)
        .agg(F.sum("n_events").alias("n_events"))
        .filter(2 * F.col("n_events") >= limit)
        .select("user_id", F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot"))
    )
    return lookup_join(slotted, wanted, ["user_id", "slot"], "left_semi").drop("slot")


def detect_rate_alerts(
    ticks: DataFrame, span: int = BURST_WINDOW, limit: int = BURST_EVENTS
) -> DataFrame:
    """The users of ``user_ticks`` who reach ``limit`` events in less than ``span`` microseconds."""
    near = _filter_burst_candidates(ticks, span, limit)
    return (
        with_rolling_sum(near, ["user_id"], "event_time", "n_events", span - 1, "load")
        .filter(F.col("load") >= limit)
        .groupBy("user_id")
        .agg(F.min("event_time").alias("first_alert"), F.max("load").alias("peak_load"))
    )
