"""Skew handling strategies return the same results as their naive equivalents."""

import statistics
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaargraph.operators import adjacency, baskets, joins
from bazaargraph.operators.joins import (
    broadcast_or_salted_join,
    lookup_join,
    tiled_join,
)
from bazaargraph.operators.moderation import buying_partners
from bazaargraph.operators.ordering import (
    lower_median,
    with_preceding_sum,
    with_row_number,
    with_slices,
    with_rolling_sum,
)
from bazaargraph.operators.overlap import find_top_k_by_overlap
from bazaargraph.operators.similarity import find_similar_products
from bazaargraph.operators.squares import count_user_four_cycles
from bazaargraph.operators.timelines import detect_rate_alerts
from bazaargraph.plans import JOBS
from bazaargraph.session import SHUFFLE_WIDTH, holding
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    get_reference_sql,
)


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, half with key 0 and some with a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(
        F.nullif(F.col("id") % 101, F.lit(5))
    )
    return spark.range(3000).select(
        key.alias("key"), "id", (F.hash("id") % 200).alias("value")
    )


def make_skewed_audiences(seed):
    """Map products to users: three users have most products, the rest a few similar ones."""
    rng = Random(seed)
    audiences = defaultdict(set)
    for user in range(60):
        first_product = rng.randrange(0, 40, 4)
        candidates = range(40) if user < 3 else range(first_product, first_product + 4)
        for product in rng.sample(
            candidates, rng.randint(len(candidates) // 2, len(candidates))
        ):
            audiences[f"p{product}"].add(f"u{user}")
    return dict(sorted(audiences.items()))


def make_links_df(spark, audiences):
    rows = [(user, product) for product, users in audiences.items() for user in users]
    return baskets.user_product_links(spark.createDataFrame(rows, baskets.LINK_KEYS))


def max_partition_share(df, partition_col):
    sizes = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


def test_lookup_join_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(100_000).withColumn(
        "key", F.when(F.col("id") % 20 == 0, F.col("id"))
    )
    joined = lookup_join(df, df.groupBy("key").count(), "key").agg(
        F.count("*"), F.sum("id")
    )
    assert_same_rows(joined.collect(), [(100_000, sum(range(100_000)))])
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("limit", [0, 50])
def test_broadcast_or_salted_join_matches_plain_join(
    spark, skewed, monkeypatch, how, limit
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    lookup = spark.range(50).select(
        F.col("id").alias("key"), F.hash("id").alias("extra")
    )
    assert_same_rows(
        broadcast_or_salted_join(skewed, lookup, 50, "key", "id", how),
        skewed.join(lookup, "key", how),
    )


def test_tiled_join_distributes_hot_key_and_matches_plain_join(skewed):
    left = skewed.filter("id < 600").select("key", "id")
    right = skewed.filter("id > 2700").select("key", "value")
    joined = tiled_join(left, right, "key", tile_rows=20)
    assert_same_rows(joined, left.join(right, "key"))
    assert max_partition_share(joined, F.spark_partition_id()) < 0.25


def test_with_slices_splits_hot_key(skewed):
    assert max_partition_share(with_slices(skewed, ["key", "id"]), "slice") < 0.25


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_number_matches_window_function(skewed, keys):
    order_by = [-F.col("value"), "id"]
    expected_col = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    assert_same_rows(
        with_row_number(skewed, keys, order_by, "n"),
        skewed.withColumn("n", expected_col),
    )


@pytest.mark.parametrize("n_slices", [1, 2, 8, 37, 300])
def test_preceding_sum_matches_window_function(spark, skewed, n_slices):
    expected_col = F.sum("value").over(Window.partitionBy("key").orderBy("id")) - F.col(
        "value"
    )
    with holding(spark, {SHUFFLE_WIDTH: str(n_slices)}):
        actual = with_preceding_sum(skewed, ["key"], ["id"], F.col("value"), "before")
    assert_same_rows(actual, skewed.withColumn("before", expected_col))


def test_duplicate_rows_are_split_across_partitions_and_numbered(spark):
    duplicates = spark.range(3000).select(
        F.lit("same").alias("key"), F.lit(1).alias("value")
    )
    assert (
        max_partition_share(
            with_slices(duplicates, ["key", "value"]), F.spark_partition_id()
        )
        < 0.25
    )
    numbered = with_row_number(duplicates, ["key"], ["value"], "n")
    assert_same_rows(numbered.select("n"), zip(range(1, 3001)))


def test_rolling_sum_includes_ties_and_both_window_bounds(skewed):
    timestamped = skewed.withColumn("time", F.timestamp_micros("value"))
    expected_col = F.sum("id").over(
        Window.partitionBy("key").orderBy("value").rangeBetween(-7, 0)
    )
    actual = with_rolling_sum(timestamped, ["key"], "time", "id", 7, "total")
    assert_same_rows(actual, timestamped.withColumn("total", expected_col))


def test_rate_alerts_handle_million_event_burst_from_one_user(spark):
    events = spark.range(1_000_001).selectExpr(
        "'robot' AS user_id",
        "timestamp_micros(30 * id) AS event_time",
        "1L AS n_events",
    )
    alerts = detect_rate_alerts(events).select(
        "user_id", F.unix_micros("first_alert"), "peak_load"
    )
    # The first and last events are exactly 30 seconds apart, so no window contains both.
    assert_same_rows(alerts, [("robot", 270, 1_000_000)])


def test_lower_median_is_exact(skewed):
    groups = collect_rows(skewed.groupBy("key").agg(F.collect_list("value")))
    assert_same_rows(
        lower_median(skewed, "key", "value", "median"),
        [(key, statistics.median_low(values)) for key, values in groups],
    )


@pytest.mark.parametrize("bulk_basket", [0, 3, 10])
def test_frequent_pairs_match_brute_force_across_bulk_thresholds(spark, bulk_basket):
    audiences = make_skewed_audiences(bulk_basket)
    pairs = [
        (a, b, len(audiences[a] & audiences[b])) for a, b in combinations(audiences, 2)
    ]
    assert_same_rows(
        baskets.frequent_pairs(make_links_df(spark, audiences), bulk_basket),
        [pair for pair in pairs if pair[2] >= 2],
    )


@pytest.mark.parametrize("relative", [False, True])
@pytest.mark.parametrize("bulk_key", [0, 3, 10, 100])
def test_top_k_by_overlap_matches_brute_force(spark, bulk_key, relative):
    audiences = make_skewed_audiences(bulk_key)
    expected = []
    for item, item_users in audiences.items():
        scored = sorted(
            (
                -len(item_users & users) / (len(item_users | users) if relative else 1),
                other,
                len(item_users & users),
            )
            for other, users in audiences.items()
            if other != item and item_users & users
        )
        expected += [
            (item, rank, *row[1:], -row[0])
            for rank, row in enumerate(scored[:6], start=1)
        ]
    links = make_links_df(spark, audiences).select("product_id", "user_id")
    top_k = find_top_k_by_overlap(links, 6, relative, bulk_key)
    assert_same_rows(top_k.withColumn("score", F.col("score").cast("double")), expected)


def test_related_products_avoids_pair_explosion_on_large_baskets(spark):
    links = spark.range(100_000).selectExpr(
        "id % 2 AS user_id", "id div 2 AS product_id"
    )
    related = baskets.related_products(links).groupBy("related_id", "n_both").count()
    assert_same_rows(related, [*[(n, 2, 49_999) for n in range(10)], (10, 2, 10)])


def test_buying_partners_avoids_pair_explosion_on_hot_products(spark):
    events = spark.range(300_000).selectExpr(
        "'2025-03-03T10:00:00' AS timestamp",
        "'ACHAT' AS action_type",
        "id div 3 AS user_id",
        "if(id % 3 < 2, id % 3, 2 + greatest(id div 3, 1)) AS product_id",
    )
    assert_same_rows(buying_partners(events), [(0, 1)])


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_prefix_filtering_finds_all_similar_products(spark, threshold):
    audiences = make_skewed_audiences(7)
    expected = []
    for (a, users_a), (b, users_b) in combinations(audiences.items(), 2):
        n_shared = len(users_a & users_b)
        n_union = len(users_a | users_b)
        if n_shared >= 3 and n_shared / n_union >= threshold:
            expected.append((a, b, n_shared, n_shared / n_union))
    assert expected
    assert_same_rows(
        find_similar_products(make_links_df(spark, audiences), threshold), expected
    )


def test_four_cycle_counts_match_brute_force(spark):
    audiences = make_skewed_audiences(11)
    expected = Counter(
        user
        for users_a, users_b in combinations(audiences.values(), 2)
        for user_pair in combinations(users_a & users_b, 2)
        for user in user_pair
    )
    cycle_counts = count_user_four_cycles(make_links_df(spark, audiences)).filter(
        "n_squares > 0"
    )
    assert_same_rows(cycle_counts.drop("n_products"), expected.items())


@pytest.mark.parametrize("name", ["seller_affinity", "dense_core", "hop_distances"])
def test_hub_splitting_preserves_results(spark, odd_dir, monkeypatch, name):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    monkeypatch.setattr(adjacency, "MIN_HUB_LINKS", 0)
    assert_matches_sql(JOBS[name](session, odd_dir), odd_dir, get_reference_sql(name))
