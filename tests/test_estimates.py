"""Tests that approximate results match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import reduce
from itertools import combinations
from operator import or_

import pytest
from pyspark.sql import functions as F

from bazaargraph.operators import sketches
from bazaargraph.plans import estimates
from bazaargraph.plans.common_sql import NEIGHBOURS_CTE, STORED_EVENTS_CTE
from bazaargraph.schema import ID_FIELDS
from tests.support import (
    assert_same_rows,
    event,
    make_events_df,
    collect_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_sets_by_key(data_dir, query):
    """Run a query and collect its last column into sets, grouped by the remaining columns."""
    sets_by_key = defaultdict(set)
    for *key, member in collect_rows(run_sql(data_dir, query)):
        sets_by_key[key[0] if len(key) == 1 else tuple(key)].add(member)
    return dict(sets_by_key)


def assert_heavy_hitters(result, data_dir):
    estimated_counts = {(row.type, row.id): row.n_events for row in result.collect()}
    for role, field in ID_FIELDS.items():
        ids = run_sql(
            data_dir, f"SELECT {field} FROM market_events WHERE {field} IS NOT NULL"
        )
        error_bound = 0.001 * len(ids)
        for (vertex_id,), n_events in Counter(collect_rows(ids)).items():
            estimate = estimated_counts.pop((role, vertex_id), None)
            if estimate is None:
                assert n_events < 2 * error_bound
            else:
                assert (
                    n_events >= error_bound and abs(estimate - n_events) <= error_bound
                )
    assert not estimated_counts


def test_live_metrics(spark, data_dir):
    (exact,) = collect_rows(run_sql(data_dir, estimates.EXACT_LIVE_METRICS_SQL))
    (estimated,) = collect_rows(estimates.approx_live_metrics(spark, data_dir))
    assert estimated[:3] == pytest.approx(exact[:3], rel=0.05, abs=2)
    assert estimated[3] == exact[3]


def test_hll_sketch_of_million_ids_is_compact_and_accurate(spark):
    ids = spark.range(1_000_000).select(F.col("id").cast("string"))
    sketch = sketches.build_hll_sketch("id")
    size, estimate = ids.agg(F.length(sketch), F.hll_sketch_estimate(sketch)).first()
    assert size < 40_000
    assert estimate == pytest.approx(1_000_000, rel=0.02)


def test_heavy_vertices(spark, data_dir):
    assert_heavy_hitters(estimates.approx_heavy_vertices(spark, data_dir), data_dir)


def test_heavy_vertices_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    users = [f"u{n}" if n % 499 else "steady" for n in range(60_000)]
    users = ["early"] * 125 + users + ["light"] * 55 + ["late"] * 125
    data_dir = write_tables(
        tmp_path, {"market_events": [{"user_id": u} for u in users]}, n_files=6
    )
    assert_heavy_hitters(
        estimates.approx_heavy_vertices(spark, data_dir, max_files=2), data_dir
    )


def test_weekly_audience(spark, data_dir):
    query = f"""
        WITH {STORED_EVENTS_CTE} SELECT product_cat, event_date, user_id FROM timed
        WHERE product_cat IS NOT NULL AND user_id IS NOT NULL"""
    users = query_sets_by_key(data_dir, query)
    n_events = Counter(row[:2] for row in collect_rows(run_sql(data_dir, query)))
    rows = collect_rows(estimates.approx_weekly_audience(spark, data_dir))
    assert_same_rows([(row[:2], row[2]) for row in rows], n_events.items())
    for category, day, _, n_daily_users, n_weekly_users in rows:
        weekly_users = set().union(
            *[users.get((category, day - timedelta(n)), ()) for n in range(7)]
        )
        exact = len(users[category, day]), len(weekly_users)
        assert (n_daily_users, n_weekly_users) == pytest.approx(exact, rel=0.05, abs=3)


def test_daily_sketches_merge_over_date_range(spark):
    visits = [(0, "a"), (1, "b"), (1, ""), (2, "b"), (3, "c")]
    events = make_events_df(
        spark, [event(day * 86_400, user_id=user) for day, user in visits]
    )
    daily_sketches = sketches.build_daily_audience_sketches(events)
    audience = sketches.estimate_audience_between(
        daily_sketches, date(2025, 3, 4), date(2025, 3, 5)
    )
    assert_same_rows(audience, [("Tools", 2)])


def test_audience_overlap(spark, data_dir):
    users = query_sets_by_key(
        data_dir,
        "SELECT product_cat, user_id FROM market_events WHERE product_cat || user_id IS NOT NULL",
    )
    rows = collect_rows(estimates.approx_audience_overlap(spark, data_dir))
    assert_same_rows([row[:2] for row in rows], combinations(sorted(users), 2))
    for a, b, n_union, n_intersection in rows:
        exact = len(users[a] | users[b]), len(users[a] & users[b])
        assert (n_union, n_intersection) == pytest.approx(
            exact, abs=max(0.05 * exact[0], 3)
        )
        assert 0 <= n_intersection <= n_union


def test_price_quantiles(spark, data_dir):
    query = f"""
        WITH {STORED_EVENTS_CTE} SELECT product_cat, action_type, list(usable_price ORDER BY usable_price)
        FROM stored WHERE usable_price IS NOT NULL GROUP BY ALL"""
    prices_by_group = {
        row[:2]: row[2] for row in collect_rows(run_sql(data_dir, query))
    }
    for row in collect_rows(estimates.approx_price_quantiles(spark, data_dir)):
        prices = prices_by_group.pop(row[:2])
        assert row[2] == len(prices)
        for quantile, price in zip((0.25, 0.5, 0.75, 0.99), row[3:], strict=True):
            assert price in prices
            assert bisect_left(prices, price) / len(prices) <= quantile + 0.005
            assert bisect_right(prices, price) / len(prices) >= quantile - 0.005
    assert not prices_by_group


def test_vertex_reach(spark, data_dir):
    adjacency = query_sets_by_key(data_dir, f"WITH {NEIGHBOURS_CTE} FROM links")
    rows = estimates.approx_vertex_reach(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(v, len(neighbours)) for v, neighbours in adjacency.items()],
    )
    vertex_bits = {vertex: 1 << n for n, vertex in enumerate(adjacency)}
    reach_masks = {
        vertex: sum(map(vertex_bits.get, neighbours | {vertex}))
        for vertex, neighbours in adjacency.items()
    }
    for column in ("reach_2", "reach_3"):
        reach_masks = {
            vertex: reduce(or_, map(reach_masks.get, neighbours))
            for vertex, neighbours in adjacency.items()
        }
        exact_sizes = [reach_masks[row.id].bit_count() for row in rows]
        errors = [
            (abs(row[column] - size), size) for row, size in zip(rows, exact_sizes)
        ]
        assert sum(
            error <= max(0.15 * size, 2) for error, size in errors
        ) >= 0.95 * len(rows)
        assert all(error <= max(0.5 * size, 3) for error, size in errors)
