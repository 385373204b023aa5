"""Example-based and property-based tests for the graph built from events."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bazaargraph.operators.dashboard import headline_counts, with_color
from bazaargraph.operators.graph import (
    build_graph,
    collapse_edges,
    degrees,
    resolve_endpoints,
    unique_vertices,
    incident_vertices,
)
from tests.support import (
    assert_same_rows,
    event,
    make_events_df,
    make_table_df,
    make_graph,
    collect_rows,
)

IDS = st.sampled_from([None, "", "a", "A", "b", "c"])


@pytest.fixture
def five_events(spark):
    rows = [
        ("u1", "p1", "s1", "AIME"),
        ("u1", "p1", "s1", "ACHAT"),
        ("u2", "p1", "s2", "AIME"),
        ("u2", "p2", "s1", "VOUT"),
        ("u1", "p1", "s1", "AIME"),
    ]
    events = [
        event(user_id=u, product_id=p, seller_id=s, action_type=a)
        for u, p, s, a in rows
    ]
    return build_graph(make_events_df(spark, events))


def test_degrees_and_interaction_counts_include_offer_edges(five_events):
    assert_same_rows(
        degrees(five_events.edges).select("id", "in_degree", "out_degree"),
        [
            ("p1", 8, 0),
            ("p2", 2, 0),
            ("u1", 0, 3),
            ("u2", 0, 2),
            ("s1", 0, 4),
            ("s2", 0, 1),
        ],
    )
    assert_same_rows(headline_counts(five_events), [(True, 2, 2, 2, 10)])


def test_id_with_two_types_yields_two_vertices_and_deduplicates_to_user(spark):
    graph = build_graph(
        make_events_df(spark, [event(user_id="x", product_id="x", seller_id=None)])
    )
    assert_same_rows(
        graph.vertices, [("x", "USER"), ("x", "PRODUCT"), (None, "SELLER")]
    )
    assert_same_rows(
        unique_vertices(graph.vertices), [("x", "USER", 2), (None, "SELLER", 1)]
    )
    assert_same_rows(degrees(graph.edges), [("x", 2, 1, 3), (None, 0, 1, 1)])


def test_endpoint_join_is_null_safe_and_unmatched_endpoints_are_gray(spark):
    graph = make_graph(
        spark, [(None, "USER"), ("idle", "SELLER")], [(None, "unwritten", "AIME")]
    )
    assert_same_rows(incident_vertices(*graph), [(None, "USER")])
    assert_same_rows(
        with_color(resolve_endpoints(graph)),
        [(None, True, "USER", "skyblue"), ("unwritten", False, None, "gray")],
    )


def test_collapse_edges_keeps_latest_label_even_if_null(spark):
    edges = [
        (1, "a", "b", "VOUT"),
        (2, "a", "b", None),
        (1, "b", "a", "AIME"),
        (1, "b", "a", None),
    ]
    assert_same_rows(
        collapse_edges(make_table_df(spark, "edge_history", edges), "batch_id"),
        [("a", "b", None, 2), ("b", "a", "AIME", 2)],
    )


@given(st.lists(st.tuples(IDS, IDS, IDS), min_size=5))
def test_each_event_yields_two_edges_and_four_endpoints(spark, rows):
    events = [event(user_id=u, product_id=p, seller_id=s) for u, p, s in rows]
    degrees_df = degrees(build_graph(make_events_df(spark, events)).edges).drop("id")
    totals = [sum(column) for column in zip(*collect_rows(degrees_df))]
    assert totals == [2 * len(rows), 2 * len(rows), 4 * len(rows)]


@given(st.lists(st.tuples(st.integers(0, 3), IDS, IDS, IDS), min_size=5))
def test_per_batch_degrees_sum_to_total_degrees(spark, rows):
    edges = make_table_df(spark, "edge_history", rows)
    total_degrees = degrees(edges, by=["batch_id"]).groupBy("id").sum("degree")
    assert_same_rows(
        total_degrees,
        Counter(endpoint for row in rows for endpoint in row[1:3]).items(),
    )
