"""Time-series metrics for activity, user retention and graph growth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaargraph.functions.clock import utc_date
from bazaargraph.functions.values import explode_rows, all_not_null, revenue
from bazaargraph.operators.events import (
    WINDOW,
    action_counts,
    timed_events,
    with_event_time,
)
from bazaargraph.operators.ordering import with_rolling_sum
from bazaargraph.operators.ranking import PREVIEW_ROWS, get_top_k_per_group
from bazaargraph.schema import PURCHASE
from bazaargraph.session import estimate_partitions

# Cube dimensions, mapped to the bit that each sets in ``grouping_level`` when rolled up.
_CUBE_COLUMNS = {"event_date": 4, "city": 2, "product_cat": 1}


def _event_date() -> Column:
    return utc_date("event_time").alias("event_date")


def _grouping_level(group_cols: Sequence[str]) -> int:
    return sum(bit for name, bit in _CUBE_COLUMNS.items() if name not in group_cols)


def _first_user_row_flags() -> dict[int, Column]:
    """Return a flag per grouping level that marks each user's first row in each cube cell.

    Every subset of the three dimensions is a prefix of some rotation, so three sorts are enough.
    """
    dimensions, flags = list(_CUBE_COLUMNS), {}
    # Ids often share a prefix, so their hashes sort faster.
    user_window = Window.partitionBy(F.xxhash64("user_id"), "user_id")
    for start in range(len(dimensions)):
        sort_cols = dimensions[start:] + dimensions[:start]
        prev_row = F.lag(F.struct(*sort_cols)).over(user_window.orderBy(*sort_cols))
        is_first = prev_row.isNull()
        flags.setdefault(_grouping_level([]), is_first)
        for prefix_len, name in enumerate(sort_cols, start=1):
            is_first = is_first | ~prev_row[name].eqNullSafe(F.col(name))
            flags.setdefault(_grouping_level(sort_cols[:prefix_len]), is_first)
    return flags


def activity_cube(events: DataFrame) -> DataFrame:
    """Aggregate events, users, purchases and revenue by date, city and category, with subtotals.

    Cities are trimmed and lower-cased. ``grouping_level`` is a bitmask of rolled-up dimensions:
    4 for date, 2 for city and 1 for category.
    """
    city = F.nullif(F.lower(F.trim("user_city")), F.lit("")).alias("city")
    is_purchase = F.col("action_type") == PURCHASE
    # Pre-aggregate to one row per user and cell, regardless of the user's event count.
    per_user = (
        events.transform(with_event_time)
        .groupBy(_event_date(), "user_city", "product_cat", "user_id")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(is_purchase).alias("n_purchases"),
            F.sum(F.when(is_purchase, revenue()).otherwise(0.0)).alias("revenue"),
        )
        .withColumn("city", city)
        .repartition(estimate_partitions(events), "user_id")
    )
    # The cube expands its input 8x, so pre-aggregate to cells with additive user counts per level.
    first_row_flags = sorted(_first_user_row_flags().items())
    user_flags = {
        f"users_{n}": is_first & all_not_null("user_id")
        for n, is_first in first_row_flags
    }
    agg_exprs = [
        F.sum(name).alias(name) for name in ("n_events", "n_purchases", "revenue")
    ]
    agg_exprs += [F.count_if(name).alias(name) for name in user_flags]
    cells = per_user.withColumns(user_flags).groupBy(*_CUBE_COLUMNS).agg(*agg_exprs)
    level = F.grouping_id().cast("int")
    n_users = F.array(*map(F.sum, user_flags))
    return (
        cells.cube(*_CUBE_COLUMNS)
        .agg(
            level.alias("grouping_level"),
            F.sum("n_events").alias("n_events"),
            F.get(n_users, level).alias("n_users"),
            F.sum("n_purchases").alias("n_purchases"),
            F.sum("revenue").alias("revenue"),
        )
        .select(
            "grouping_level",
            "event_date",
            "city",
            "product_cat",
            "n_events",
            "n_users",
            "n_purchases",
            "revenue",
        )
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Group users by their first active date and count those active on each later date."""
    # Each user's set is bounded by the number of dates, regardless of event count.
    active_dates = (
        timed_events(events, "user_id")
        .groupBy("user_id")
        .agg(F.collect_set(_event_date()).alias("dates"))
    )
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_date"))
    return (
        active_dates.withColumn("cohort_date", F.array_min("dates"))
        .select("cohort_date", F.explode("dates").alias("date"))
        .groupBy("cohort_date", F.datediff("date", "cohort_date").alias("day_offset"))
        .agg(F.count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def trending_products(events: DataFrame, k: int = PREVIEW_ROWS) -> DataFrame:
    """Return the top ``k`` products per date by day-over-day gain in distinct users."""
    product_window = Window.partitionBy("product_id").orderBy(F.unix_date("event_date"))
    prev_day = product_window.rangeBetween(-1, -1)
    gains = (
        timed_events(events, "user_id", "product_id")
        .groupBy(_event_date(), "product_id")
        .agg(F.count_distinct("user_id").alias("n_users"))
        .withColumn(
            "n_users_before", F.coalesce(F.sum("n_users").over(prev_day), F.lit(0))
        )
        .withColumn("gain", F.col("n_users") - F.col("n_users_before"))
        .filter(F.col("gain") > 0)
    )
    top_k = get_top_k_per_group(
        gains, ["event_date"], [F.desc("gain"), "product_id"], k
    )
    return top_k.select(
        "event_date", "rank", "product_id", "n_users", "n_users_before", "gain"
    )


def activity_spikes(
    events: DataFrame, lookback: int = 20, factor: int = 3, min_events: int = 10
) -> DataFrame:
    """Find action counts above ``factor`` times their mean over the prior ``lookback`` windows."""
    counts = action_counts(timed_events(events))
    rolling_counts = with_rolling_sum(
        counts,
        ["action_type"],
        "window_start",
        "n_events",
        lookback * WINDOW,
        "n_recent",
    )
    return (
        rolling_counts.withColumn("n_before", F.col("n_recent") - F.col("n_events"))
        .filter(F.col("n_events") >= min_events)
        .filter(F.col("n_events") * lookback > F.col("n_before") * factor)
        .select("window_start", "action_type", "n_events", "n_before")
    )


def graph_growth(events: DataFrame) -> DataFrame:
    """Count new users, products and sellers per date, with cumulative entity and edge counts."""
    id_fields = {"users": "user_id", "products": "product_id", "sellers": "seller_id"}
    # Treat the date as a fourth kind of id, so that the same scan also counts the events.
    id_rows = explode_rows(
        *[{"kind": F.lit(kind), "id": field} for kind, field in id_fields.items()],
        {"kind": F.lit("date"), "id": F.unix_date("event_date").cast("string")},
    )
    daily = (
        timed_events(events)
        .select(_event_date(), *id_fields.values())
        .select("event_date", id_rows)
        .filter(all_not_null("id"))
        .groupBy("kind", "id")
        .agg(F.min("event_date").alias("event_date"), F.count("*").alias("n_events"))
        .groupBy("event_date")
        .agg(
            *[
                F.count_if(F.col("kind") == kind).alias(f"new_{kind}")
                for kind in id_fields
            ],
            F.sum(F.when(F.col("kind") == "date", F.col("n_events"))).alias("n_events"),
        )
    )
    # An unpartitioned window is safe here, as there is only one row per date.
    cumulative_window = Window.orderBy("event_date")
    return daily.select(
        "event_date",
        *[f"new_{kind}" for kind in id_fields],
        *[
            F.sum(f"new_{kind}").over(cumulative_window).alias(f"n_{kind}")
            for kind in id_fields
        ],
        (2 * F.sum("n_events").over(cumulative_window)).alias("n_interactions"),
    )
