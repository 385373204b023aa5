"""Test that shuffle size stays proportional to input size and task count scales with row count."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from bazaargraph import session
from bazaargraph.models import listings, recommendations
from bazaargraph.operators.activity import activity_cube
from bazaargraph.operators.timelines import (
    detect_rate_alerts,
    count_user_events_by_timestamp,
)
from bazaargraph.plans.predictions import TRAINING_CUTOFF
from bazaargraph.schema import LINK_KEYS
from bazaargraph.sources import scratch
from tests.support import assert_same_rows, timestamp_at, event, make_events_df


def measure_largest_shuffle(df):
    """Execute the DataFrame and return the row and partition counts of its largest shuffle."""
    df.collect()
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        if node.nodeName() == "Exchange":
            n_rows = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append((n_rows, node.numPartitions()))
    return max(shuffles)


def test_category_votes_are_not_shuffled_once_per_category(spark, monkeypatch):
    rows = [(f"p{n}", f"c{n % 20}", f"u{n % 23}", f"s{n % 20}") for n in range(600)]
    events = make_events_df(
        spark,
        [
            event(product_id=p, product_cat=c, user_id=u, seller_id=s)
            for p, c, u, s in rows
        ],
    )
    products = listings.category_predictions(events)
    assert measure_largest_shuffle(products)[0] <= 3 * 600
    assert_same_rows(products, [(p, c, c) for p, c, *_ in rows])
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    assert measure_largest_shuffle(listings.category_predictions(events)) == (1800, 18)


def test_recommendations_do_not_shuffle_ten_candidates_per_link(spark):
    links = [
        (f"u{user}", f"p{user % 10}-{n}") for user in range(200) for n in range(20)
    ]
    events = make_events_df(spark, [event(user_id=u, product_id=p) for u, p in links])
    with session.holding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        n_rows, _ = measure_largest_shuffle(
            recommendations.recommend(events, TRAINING_CUTOFF)
        )
    assert n_rows <= 4 * len(links)


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PAGE_PLACES", 4)
    monkeypatch.setattr(recommendations, "LINKS_PER_COPY", 30)
    rng = Random(4)
    groups = [[f"p{size}-{n}" for n in range(size)] for size in (3, 8, 15, 40)]
    seen_by_user = {
        f"u{n}": set(rng.choices(groups[n % 4], k=1 + n % 9)) for n in range(120)
    }
    seen_by_user["collector"] = set(sorted(set().union(*groups))[3:])
    links = [
        event(user_id=user, product_id=p)
        for user, seen in seen_by_user.items()
        for p in sorted(seen)
    ]
    events = make_events_df(spark, links)
    rankings = recommendations._rank_products_by_cluster(
        events.select(*LINK_KEYS), iterations=5
    ).collect()

    expected = []
    for user, seen in seen_by_user.items():
        n_seen = Counter(row.taste for row in rankings if row.product_id in seen)
        scores = defaultdict(float)
        for row in rankings:
            affinity = 1.0 if row.taste is None else n_seen[row.taste] / (len(seen) + 1)
            scores[row.product_id] = max(scores[row.product_id], affinity * row.share)
        top_products = sorted(
            (-scores[product], product) for product in scores.keys() - seen
        )[:10]
        expected += [
            (user, rank, p, -score)
            for rank, (score, p) in enumerate(top_products, start=1)
        ]
    assert_same_rows(recommendations.recommend(events, TRAINING_CUTOFF), expected)


def test_cube_does_not_shuffle_users_once_per_grouping_level(spark, monkeypatch):
    events = make_events_df(spark, [event(user_id=f"u{n}") for n in range(2000)])
    cube = activity_cube(events)
    assert measure_largest_shuffle(cube)[0] <= 2000
    assert_same_rows(
        cube.select("grouping_level", "n_users"), [(n, 2000) for n in range(8)]
    )
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    assert measure_largest_shuffle(activity_cube(events)) == (2000, 20)


def test_rate_alerts_do_not_materialize_low_rate_events(spark, monkeypatch):
    original_store, row_counts = scratch._store, []

    def store_and_count(df, path):
        stored_df = original_store(df, path)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_and_count)
    low_rate = [event(600 + 20 * n, user_id=f"u{n % 3}") for n in range(2000)]
    burst = [event(25 + n) for n in range(10)]
    invalid = [event(None), event(user_id=None)] * 10
    alerts = detect_rate_alerts(
        count_user_events_by_timestamp(
            make_events_df(spark, low_rate + burst + invalid)
        )
    )
    assert_same_rows(alerts, [("u1", timestamp_at(34), 10)])
    assert sum(row_counts) <= 4 * len(burst)


@pytest.mark.parametrize("limit", [1, 7, 10])
def test_rate_alerts_match_brute_force_sliding_window(spark, limit):
    rng, window_micros = Random(limit), 30
    users = [None, "", *(f"u{n}" for n in range(150))]
    event_counts = [
        (u, rng.randrange(-150, 150), rng.randint(1, 3)) for u in users * 12
    ]
    event_counts += [
        *event_counts[:200],
        (None, 0, 10),
        ("", -1, 9),
        ("", 28, 1),
        ("rim", 0, 9),
        ("rim", 30, 1),
    ]

    expected = []
    for user in [*users, "rim"]:
        timeline = [(ts, n) for u, ts, n in event_counts if u == user]
        window_counts = {
            end: sum(n for ts, n in timeline if end - window_micros < ts <= end)
            for end, _ in timeline
        }
        if breaches := {
            end: count for end, count in window_counts.items() if count >= limit
        }:
            expected.append((user, min(breaches), max(breaches.values())))
    counts_df = spark.createDataFrame(
        [*event_counts, ("untimed", None, 10)],
        "user_id string, event_time long, n_events long",
    )
    timestamped_df = counts_df.withColumn(
        "event_time", F.timestamp_micros("event_time")
    )
    alerts = detect_rate_alerts(timestamped_df, window_micros, limit)
    assert_same_rows(
        alerts.withColumn("first_alert", F.unix_micros("first_alert")), expected
    )
