"""Check jobs on small inputs against results computed by hand from their definitions."""

import math
from datetime import date, datetime

import pytest

from bazaargraph.plans import JOBS
from tests.support import (
    assert_same_rows,
    timestamp_at,
    event,
    add_arrival_metadata,
    write_tables,
)

HOUR, DAY = 3600, 86_400
MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2025, 3, day) for day in (3, 4, 5, 6))


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner taking events in arrival order. Streams read them in two batches."""

    def run_job(name, events=(), streaming=False, **tables):
        data_dir = write_tables(
            tmp_path,
            {"market_events": add_arrival_metadata(events), **tables},
            n_files=2,
        )
        return JOBS[name](spark, data_dir, **({"max_files": 1} if streaming else {}))

    return run_job


def make_purchase_event(seconds=0, **fields):
    return event(seconds, action_type="ACHAT", **fields)


def make_intent_event(seconds=0, **fields):
    return event(seconds, action_type="VOUT", **fields)


def parse_id_pairs(text):
    """Parse whitespace-separated two-character tokens into ID pairs."""
    return [tuple(token) for token in text.split()]


def edges(text, relationship="AIME"):
    return [(0, src, dst, relationship) for src, dst in parse_id_pairs(text)]


def test_purchase_funnel_uses_first_intent_after_like(run):
    journeys = {
        "middle intent": [
            make_intent_event(0),
            event(10),
            make_intent_event(20),
            make_purchase_event(30),
            make_intent_event(40),
        ],
        "buys too early": [
            make_intent_event(0),
            event(10),
            make_purchase_event(15),
            make_intent_event(20),
            make_intent_event(40),
        ],
        "all at once": [event(5), make_intent_event(5), make_purchase_event(5)],
        "never wants": [
            make_intent_event(0),
            event(10),
            make_purchase_event(20),
            make_intent_event(None),
        ],
        "never likes": [make_intent_event(0), make_purchase_event(10)],
    }
    events = [
        {**step, "user_id": user}
        for user, journey in journeys.items()
        for step in journey
    ]
    assert_same_rows(run("purchase_funnel", events), [("p1", 4, 3, 2, 0.5)])


def test_price_history_starts_new_version_when_price_reverts(run):
    quotes = [
        (0, 10.0),
        (5, 10.0),
        (9, 8.0),
        (9, 10.0),
        (12, -1.0),
        (20, 10.0),
        (None, 3.0),
    ]
    assert_same_rows(
        run(
            "offer_price_history",
            [event(seconds, price=price) for seconds, price in quotes],
        ),
        [
            ("s1", "p1", 1, 10.0, timestamp_at(0), timestamp_at(9), 2),
            ("s1", "p1", 2, 8.0, timestamp_at(9), timestamp_at(9), 1),
            ("s1", "p1", 3, 10.0, timestamp_at(9), None, 2),
        ],
    )


def test_event_is_late_from_exactly_one_minute_after_window_end(run):
    arrivals = [
        (89.999999, 0),
        (29, 1),
        (None, 2),
        (90, HOUR),
        (29, HOUR + 1),
        (30, HOUR + 2),
    ]
    events = [
        event(seconds, landed_at=timestamp_at(arrival)) for seconds, arrival in arrivals
    ]
    assert_same_rows(
        run("late_event_report", events),
        [
            (timestamp_at(0), 3, 1, 1, 0, 60_999_999),
            (timestamp_at(HOUR), 3, 0, 2, 1, 61_000_000),
        ],
    )


def test_activity_cube_distinguishes_null_keys_from_subtotals(run):
    null_key_event = make_purchase_event(
        None, user_id=None, user_city=" ", product_cat=None, price=math.inf
    )
    keyed_metrics = (2, 1, 1, 10.0)
    null_key_metrics = (1, 0, 1, 0.0)
    assert_same_rows(
        run(
            "activity_cube",
            [make_purchase_event(user_city=" TOWN "), event(), null_key_event],
        ),
        [
            (0, MONDAY, "town", "Tools", *keyed_metrics),
            (1, MONDAY, "town", None, *keyed_metrics),
            (2, MONDAY, None, "Tools", *keyed_metrics),
            (3, MONDAY, None, None, *keyed_metrics),
            (4, None, "town", "Tools", *keyed_metrics),
            (5, None, "town", None, *keyed_metrics),
            (6, None, None, "Tools", *keyed_metrics),
            *[(level, None, None, None, *null_key_metrics) for level in range(7)],
            (7, None, None, None, 3, 1, 2, 10.0),
        ],
    )


def test_spike_must_exceed_three_times_mean_of_previous_twenty_windows(run):
    counts = {0: 80, 600: 12, 630: 10, 3000: 9}
    events = [event(seconds) for seconds, n in counts.items() for _ in range(n)]
    expected = [(timestamp_at(0), "AIME", 80, 0), (timestamp_at(630), "AIME", 10, 12)]
    assert_same_rows(run("activity_spikes", events), expected)


def test_cohort_retention_uses_calendar_days(run):
    visits = [
        ("a", DAY - 1),
        ("a", DAY),
        ("a", DAY),
        ("b", 0),
        ("b", 3 * DAY),
        ("c", DAY),
    ]
    assert_same_rows(
        run(
            "cohort_retention",
            [event(seconds, user_id=user) for user, seconds in visits],
        ),
        [(MONDAY, 0, 2, 2, 1.0), (MONDAY, 1, 1, 2, 0.5), (MONDAY, 3, 1, 2, 0.5)]
        + [(TUESDAY, 0, 1, 1, 1.0)],
    )


def test_trending_products_compare_with_previous_calendar_day(run):
    links_by_day = {0: "ax ax bx ay", 1: "ax bx ay by az", 3: "ax"}
    events = [
        event(day * DAY, user_id=user, product_id=product)
        for day, links in links_by_day.items()
        for user, product in parse_id_pairs(links)
    ]
    assert_same_rows(
        run("trending_products", events),
        [
            (MONDAY, 1, "x", 2, 0, 2),
            (MONDAY, 2, "y", 1, 0, 1),
            (TUESDAY, 1, "y", 2, 1, 1),
        ]
        + [(TUESDAY, 2, "z", 1, 0, 1), (THURSDAY, 1, "x", 1, 0, 1)],
    )


def test_graph_growth_counts_each_id_once_per_vertex_type(run):
    events = [
        event(2 * DAY, user_id="s1"),
        event(0),
        event(3 * DAY, user_id=None),
        event(None),
    ]
    assert_same_rows(
        run("graph_growth", events),
        [(MONDAY, 1, 1, 1, 1, 1, 1, 2), (WEDNESDAY, 1, 0, 0, 2, 1, 1, 4)]
        + [(THURSDAY, 0, 0, 0, 2, 1, 1, 6)],
    )


def test_duplicate_purchase_does_not_count_as_repeat_buyer(run):
    events = [
        make_purchase_event(0),
        make_purchase_event(0),
        make_purchase_event(1, user_id="u2"),
        make_purchase_event(2, user_id="u2", price=math.nan),
    ]
    events += [
        make_purchase_event(3, user_id=None),
        event(user_id="u3", product_id="p2"),
        make_purchase_event(seller_id=None),
    ]
    assert_same_rows(run("seller_scorecard", events), [("s1", 2, 3, 4, 2, 1, 30.0)])


def test_top_ten_products_per_category_rank_by_distinct_buyers(run):
    events = [make_purchase_event(product_id=product) for product in "aaabcdefghijk"]
    events += [
        make_purchase_event(user_id="u2", product_id="k"),
        make_purchase_event(product_id="k", product_cat=None),
        event(),
    ]
    runners_up = [
        ("Tools", rank, product, 1) for rank, product in enumerate("abcdefghi", 2)
    ]
    assert_same_rows(
        run("top_products_by_category", events),
        [("Tools", 1, "k", 2), *runners_up, (None, 1, "k", 1)],
    )


def test_price_outliers_differ_more_than_tenfold_from_lower_median(run):
    prices = [0.5, 1.0, 10.0, 50.0, 100.0, 101.0, 0.0, math.inf]
    assert_same_rows(
        run("price_outliers", [event(price=price) for price in prices]),
        [(0, "p1", "Tools", 0.5, 10.0, "low"), (5, "p1", "Tools", 101.0, 10.0, "high")],
    )


def test_price_drop_alerts_target_non_buyers_who_last_saw_higher_price(run):
    events = [event(0, user_id=user, price=20.0) for user in "abc"]
    events += [
        make_intent_event(1, user_id="b", price=15.0),
        make_purchase_event(None, user_id="c", seller_id="s2"),
    ]
    events += [event(9, user_id=None, price=5.0), event(9, user_id=None, price=15.0)]
    assert_same_rows(run("price_drop_alerts", events), [("a", "s1", "p1", 20.0, 15.0)])


def test_also_bought_suggestions_sum_shared_buyer_counts(run):
    links = parse_id_pairs("ax ay bx by bz bz cx cw dq")
    assert_same_rows(
        run(
            "also_bought_suggestions",
            [make_purchase_event(user_id=u, product_id=p) for u, p in links],
        ),
        [
            ("a", 1, "z", 2),
            ("a", 2, "w", 1),
            ("b", 1, "w", 1),
            ("c", 1, "y", 2),
            ("c", 2, "z", 1),
        ],
    )


def test_competing_sellers_are_compared_on_lowest_prices(run):
    offers = zip(
        parse_id_pairs("ax ax bx ay by az bz aw cq"),
        [9.0, 3.0, 5.0, 5.0, 5.0, 0.0, 7.0, 1.0, 1.0],
    )
    events = [event(seller_id=s, product_id=p, price=price) for (s, p), price in offers]
    assert_same_rows(run("competing_sellers", events), [("a", "b", 3, 0.75, 1, 0)])


def test_top_competitors_rank_by_jaccard_similarity_not_shared_count(run):
    offers = parse_id_pairs("ax ay bx bx cx cy cu cv cw dy eq")
    competitors = run(
        "closest_rivals", [event(seller_id=s, product_id=p) for s, p in offers]
    )
    assert_same_rows(
        competitors.filter("seller_id IN ('a', 'e')"),
        [("a", 1, "b", 1, 0.5), ("a", 2, "d", 1, 0.5), ("a", 3, "c", 2, 0.4)],
    )


def test_user_seller_paths_connect_only_known_user_and_seller_vertices(run):
    vertices = [
        (0, "u", "USER"),
        (1, "s", "SELLER"),
        (1, "s", "USER"),
        (0, "t", "USER"),
    ]
    history = (
        edges("ux uy uy vx sy") + edges("ux", "ACHAT") + edges("sx sy sy tx", "PROPOSE")
    )
    assert_same_rows(
        run("user_seller_paths", vertex_history=vertices, edge_history=history),
        [("u", "s", 2, 1), ("s", "s", 1, 0)],
    )


def test_hits_scores_on_path_graph_are_fibonacci_ratios(run):
    assert_same_rows(
        run(
            "hubs_and_authorities",
            edge_history=edges("ax ax ay bx") + edges("sx", "PROPOSE"),
        ),
        [("x", "authority", 10946 / 17711), ("y", "authority", 6765 / 17711)]
        + [("a", "hub", 17711 / 28657), ("b", "hub", 10946 / 28657)],
    )


def test_community_detection_uses_edge_weights_and_breaks_ties_by_lowest_label(run):
    assert_same_rows(
        run("taste_communities", edge_history=edges("ax ay by bz bz")),
        [("a", "USER", "x", 3), ("x", "PRODUCT", "x", 3), ("y", "PRODUCT", "x", 3)]
        + [("b", "USER", "z", 2), ("z", "PRODUCT", "z", 2)],
    )


def test_history_integrity_detects_duplicated_and_partially_written_batches(run):
    vertices = [(None, "USER"), ("p", "PRODUCT"), ("s", "SELLER")]
    edge_rows = [(None, "p", "AIME"), ("s", "p", "PROPOSE")]
    batches = [
        (vertices, edge_rows),
        (2 * vertices, edge_rows),
        (vertices, edge_rows[:1]),
        ([], edge_rows),
    ]
    audit = run(
        "history_integrity",
        vertex_history=[
            (batch_id, *row)
            for batch_id, (rows, _) in enumerate(batches)
            for row in rows
        ],
        edge_history=[
            (batch_id, *row)
            for batch_id, (_, rows) in enumerate(batches)
            for row in rows
        ],
    )
    assert_same_rows(
        audit,
        [(0, 3, 2, 1, 0, 0, 0, True), (1, 6, 2, 1, 3, 0, 0, False)]
        + [(2, 3, 1, 0, 0, 0, 1, False), (3, 0, 2, 1, 0, 3, 0, False)],
    )


def test_degree_distribution_groups_by_highest_priority_vertex_type(run):
    vertices = [
        (0, "a", "SELLER"),
        *[(1, vertex_id, "USER") for vertex_id in "abcd"],
        (0, "x", "PRODUCT"),
    ]
    history = [*edges("aa bx"), (0, "c", None, "AIME")]
    assert_same_rows(
        run("degree_distribution", vertex_history=vertices, edge_history=history),
        [
            ("USER", 0, 1, 1.0),
            ("USER", 1, 2, 0.75),
            ("USER", 2, 1, 0.25),
            ("PRODUCT", 1, 1, 1.0),
        ],
    )


@pytest.mark.parametrize("year", [2025, 1969, 1])
def test_window_closes_two_batches_after_watermark_delay_elapses(run, year):
    offset = (datetime(year, 3, 3) - timestamp_at(0)).total_seconds()
    event_times_by_day = [[0, 90], [1], [2, 30, 95]]
    events = [
        event(offset + seconds, landed_at=timestamp_at(day * DAY))
        for day, event_times in enumerate(event_times_by_day)
        for seconds in event_times
    ]
    totals = [(MONDAY, 0, 1), (MONDAY, 90, 1), (TUESDAY, 0, 2)]
    totals += [(WEDNESDAY, 30, 1), (WEDNESDAY, 90, 2)]
    assert_same_rows(
        run("action_count_updates", events),
        [
            (
                day,
                timestamp_at(offset + start),
                timestamp_at(offset + start + 30),
                "AIME",
                n,
            )
            for day, start, n in totals
        ],
    )


def test_late_purchase_counts_in_five_sliding_windows(run):
    sales = run(
        "stream_sliding_sales",
        [
            make_purchase_event(240),
            event(0),
            make_purchase_event(None),
            make_purchase_event(59, price=0.0),
        ],
        True,
    )
    totals = [*[(1, 0.0)] * 4, (2, 10.0), *[(1, 10.0)] * 4]
    assert_same_rows(
        sales,
        [
            (timestamp_at(60 * n), timestamp_at(60 * n + 300), "Tools", *metrics)
            for n, metrics in enumerate(totals, -4)
        ],
    )


def test_link_is_new_unless_history_has_same_directed_edge(run):
    events = [
        event(user_id=u, product_id=p) for u, p in parse_id_pairs("ax ay ay bx ay cz")
    ]
    events[2] |= {"landed_at": timestamp_at(-1), "action_type": None}
    new_links = run(
        "stream_new_links", events, True, edge_history=edges("ax xb cz", "PROPOSE")
    )
    assert_same_rows(new_links, [("a", "y", 2, None), ("b", "x", 3, "AIME")])


def test_dashboard_refresh_reassigns_vertex_to_highest_priority_type(run):
    first_batch = [("a", "SELLER"), ("b", "USER"), (None, "SELLER"), ("c", "shop")]
    second_batch = [("a", "USER"), ("b", "PRODUCT"), (None, "PRODUCT"), ("a", "USER")]
    vertices = [(0, *row) for row in first_batch + second_batch]
    tables = {"vertex_history": vertices, "edge_history": edges("ab ab ab")}
    assert_same_rows(
        run("stream_dashboard_refresh", (), True, **tables), [(2, 1, 0, 3)]
    )


def test_late_catalog_update_only_fills_missing_values(run):
    first_batch = [event(9, seller_id="old", product_cat=None)]
    first_batch += [event(20, seller_id=None, product_cat=None, price=0.0)]
    second_batch = [
        event(9, seller_id="tied", product_cat=None, price=None),
        event(1, price=99.0),
    ]
    assert_same_rows(
        run("product_catalog_upsert", first_batch + second_batch, True),
        [("p1", "tied", "Tools", 10.0, timestamp_at(1), timestamp_at(20))],
    )


def test_degree_upsert_accumulates_history_and_all_batches(run):
    events = [event(), event(None, product_id=None)]
    degrees = run(
        "degree_table_upsert", events, True, edge_history=[(0, "p1", "p1", None)] * 2
    )
    assert_same_rows(degrees, [("p1", 4, 2, 6), ("u1", 0, 2, 2), ("s1", 0, 2, 2)])


def test_time_to_first_sale_censors_unsold_products_at_last_event(run):
    events = [
        make_purchase_event(0, product_id="a"),
        event(0, product_id="b"),
        make_purchase_event(3 * HOUR - 1, product_id="b"),
    ]
    events += [
        event(8 * HOUR, product_id="c"),
        event(0, product_id="d"),
        make_purchase_event(None, product_id="d"),
    ]
    events += [
        event(9 * HOUR, product_id="e", product_cat=None),
        make_purchase_event(5 * HOUR, product_id="b"),
    ]
    assert_same_rows(
        run("time_to_first_sale", events),
        [
            ("Tools", 0, 1, 0, 4, 0.75),
            ("Tools", 1, 0, 1, 3, 0.75),
            ("Tools", 2, 1, 0, 2, 0.375),
        ]
        + [("Tools", 9, 0, 1, 1, 0.375), (None, 0, 0, 1, 1, 1.0)],
    )


def test_buying_rings_are_connected_components_of_partners(run):
    purchase_times = {
        "a": 0,
        "b": HOUR,
        "c": 2 * HOUR,
        "d": 3 * HOUR + 0.000001,
        "e": 4 * HOUR,
    }
    events = [
        make_purchase_event(time, user_id=user, product_id=p)
        for user, time in purchase_times.items()
        for p in "xyz"
    ]
    events += [make_purchase_event(0, user_id="f", product_id=p) for p in "xxyw"]
    assert_same_rows(
        run(
            "buying_rings", events[::2], audit_events=add_arrival_metadata(events[1::2])
        ),
        [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1)],
    )


def test_banned_account_purge_removes_newly_orphaned_vertices(spark, tmp_path):
    reviews = [
        (1, "b", "USER", "robot"),
        (2, "b", "USER", None),
        (3, "b", "SELLER", "clear"),
    ]
    reviews += [
        (4, "c", "USER", "ring"),
        (5, "c", "USER", "clear"),
        (6, None, "USER", "robot"),
    ]
    vertices = [(0, vertex_id, "USER") for vertex_id in (*"bcxyz", None)] + [
        (1, "y", "USER"),
        (1, "b", None),
    ]
    history = [*edges("bx by cx cx"), (0, None, "b", "AIME")]
    tables = {
        "account_reviews": reviews,
        "vertex_history": vertices,
        "edge_history": history,
    }
    data_dir = write_tables(tmp_path, tables)
    remaining_vertices = [(0, "c"), (0, "x"), (0, "z"), (0, None), (1, "y")]
    expected = [("vertex", *row, None, "USER") for row in remaining_vertices]
    expected += [("edge", 0, "c", "x", "AIME")] * 2
    for _ in range(2):
        purged = JOBS["banned_account_purge"](
            spark, data_dir, str(tmp_path / "history")
        )
        assert_same_rows(purged, expected)
