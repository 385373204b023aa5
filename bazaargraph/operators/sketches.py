"""Approximate aggregations using fixed-size sketches, for metrics costly to compute exactly."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaargraph.functions.clock import utc_date
from bazaargraph.functions.values import has_valid_price, all_not_null
from bazaargraph.operators.adjacency import Adjacency, neighbour_links
from bazaargraph.operators.events import timed_events
from bazaargraph.operators.joins import lookup_join
from bazaargraph.operators.ordering import with_row_number
from bazaargraph.sources.scratch import materialize

# A HyperLogLog sketch with 2 ** bits registers has a standard error of 1.04 / sqrt(2 ** bits).
AUDIENCE_BITS = 15
REACH_BITS = 10


def build_hll_sketch(col_name: str, bits: int = AUDIENCE_BITS) -> Column:
    """Aggregate the distinct non-null values of a string column into a mergeable HLL sketch."""
    # Spark's sketch ignores empty strings, which are valid ids here, so hash the values first.
    return F.hll_sketch_agg(F.when(all_not_null(col_name), F.xxhash64(col_name)), bits)


def build_daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and an HLL sketch of ``users`` per category and date."""
    return (
        timed_events(events, "user_id", "product_cat")
        .groupBy("product_cat", utc_date("event_time").alias("event_date"))
        .agg(F.count("*").alias("n_events"), build_hll_sketch("user_id").alias("users"))
    )


def estimate_audience_between(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct users per category over an inclusive date range from daily sketches."""
    return (
        daily_sketches.filter(F.col("event_date").between(start_date, end_date))
        .groupBy("product_cat")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"))
    )


def estimate_weekly_audiences(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct users for each row of ``daily_sketches``."""
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(
            "product_cat", F.date_add("event_date", F.col("age")).alias("event_date")
        )
        .agg(
            F.max(F.when(is_same_day, F.col("n_events"))).alias("n_events"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("users"))).alias(
                "n_users_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users_week"),
        )
        .filter(all_not_null("n_events"))
    )


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate audience union and intersection sizes for every pair of categories.

    One sketch per category avoids a user-level join. Categories are numbered and each is joined to
    the sketches of those before it, so the cost after the scan is one sketch union per output row.
    """
    audiences = materialize(
        events.filter(all_not_null("user_id", "product_cat"))
        .groupBy("product_cat")
        .agg(build_hll_sketch("user_id").alias("users"))
    )
    numbered = materialize(with_row_number(audiences, (), ["product_cat"], "position"))
    category_pairs = (
        numbered.toDF("category_b", "users_b", "b")
        .filter(F.col("b") > 1)
        .withColumn("a", F.explode(F.sequence(F.lit(1), F.col("b") - 1)))
    )
    n_a = F.hll_sketch_estimate("users_a")
    n_b = F.hll_sketch_estimate("users_b")
    n_union = F.greatest(
        F.hll_sketch_estimate(F.hll_union("users_a", "users_b")), n_a, n_b
    )
    return lookup_join(
        category_pairs, numbered.toDF("category_a", "users_a", "a"), "a"
    ).select(
        "category_a",
        "category_b",
        n_union.alias("n_either"),
        F.greatest(n_a + n_b - n_union, F.lit(0)).alias("n_both"),
    )


def estimate_price_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of valid prices per category and action (rank error: 1 / accuracy)."""
    estimates = F.percentile_approx(
        "price", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        events.filter(has_valid_price())
        .groupBy("product_cat", "action_type")
        .agg(
            F.count("*").alias("n_prices"),
            *[estimates[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)],
        )
    )


def estimate_vertex_reach(edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """Return each vertex's degree and estimated h-hop reach, ``reach_h``, for h = 2..``max_hops``.

    Each vertex keeps a sketch of its reachable vertices and merges its neighbours' sketches on each
    iteration (Boldi et al., 2011). The cost is one small sketch per link, even when a hub connects
    to the whole graph.
    """
    is_self_link = F.col("id") == F.col("sender")
    with Adjacency(neighbour_links(edges), self_links=True) as graph:
        reach_sketch = build_hll_sketch("sender", REACH_BITS).alias("ball")
        n_neighbours = F.count_if(~is_self_link).alias("n_neighbours")
        state = graph.send(graph.vertices).groupBy("id").agg(reach_sketch, n_neighbours)
        for hops in range(2, max_hops + 1):
            passthrough_cols = [
                F.max(F.when(is_self_link, F.col(name))).alias(name)
                for name in state.columns[2:]
            ]
            state = (
                graph.send(state)
                .groupBy("id")
                .agg(F.hll_union_agg("ball").alias("ball"), *passthrough_cols)
                .withColumn(f"reach_{hops}", F.hll_sketch_estimate("ball"))
            )
        return materialize(state.drop("ball"))
