"""Tests for graph algorithms on inputs that need many iterations, and for the history audit."""

import pytest
from pyspark.sql import functions as F

from bazaargraph.operators import audit
from bazaargraph.operators.centrality import largest_seller, pagerank
from bazaargraph.operators.structure import (
    connected_components,
    hop_distances,
    find_k_core,
)
from bazaargraph.plans.history import replayed_batches
from bazaargraph.sources.tables import read_stored_edges
from bazaargraph.sources.versions import VersionedTables
from tests.support import assert_same_rows, make_table_df, make_graph


def make_graph_from_pairs(spark, pairs):
    return make_graph(
        spark, [], [(f"v{src:04}", f"v{dst:04}", "AIME") for src, dst in pairs]
    )


def test_long_path_graph_is_one_connected_component(spark):
    path_graph = make_graph_from_pairs(spark, [(n, n + 1) for n in range(999)])
    assert_same_rows(
        connected_components(path_graph),
        [(f"v{n:04}", "v0000", 1000) for n in range(1000)],
    )


def test_landmark_distances_have_no_hop_limit(spark):
    graph = make_graph_from_pairs(
        spark, [(0, 100), (0, 101), *[(n, n + 1) for n in range(23)]]
    )
    assert_same_rows(
        hop_distances(graph.edges, n_landmarks=1).drop("landmark"),
        [("v0100", 1), ("v0101", 1), *[(f"v{n:04}", n) for n in range(24)]],
    )


def test_k_core_prunes_iteratively_until_only_clique_remains(spark):
    chain_edges = [(n, n + step) for n in range(20) for step in (1, 2)]
    assert_same_rows(
        find_k_core(make_graph_from_pairs(spark, [(0, 3), *chain_edges]).edges),
        [("v0000", 3, 3), ("v0001", 3, 3), ("v0002", 3, 4), ("v0003", 3, 5)],
    )


def test_single_pagerank_iteration_on_star_graph(spark):
    star_graph = make_graph_from_pairs(spark, [(1, 0), (1, 0), (0, 2), (3, 0), (3, 3)])
    leaf_rank = 0.15 / 4 + 0.85 / 12
    assert dict(pagerank(star_graph.edges, iterations=1).collect()) == pytest.approx(
        {
            "v0000": 1 - 3 * leaf_rank,
            "v0001": leaf_rank,
            "v0002": leaf_rank,
            "v0003": leaf_rank,
        }
    )


def test_largest_seller_ignores_self_loops(spark):
    edges = make_graph(spark, [], [("a", "a", "PROPOSE"), ("b", "p", "PROPOSE")]).edges
    assert largest_seller(edges) == "b"


def test_fingerprint_collisions_are_not_reported_as_replays(spark, monkeypatch):
    monkeypatch.setattr(audit, "row_hash", lambda names, seed: F.lit(0))
    batch_sources = ["aab", "abb", "aba", "bba", [None, "a", "b"], ["", "a", "b"]]
    rows = [
        (batch_id, src, "p", None)
        for batch_id, src_ids in enumerate(batch_sources)
        for src in src_ids
    ]
    assert_same_rows(
        audit.find_replays(make_table_df(spark, "edge_history", rows)),
        [(2, 0, 3), (3, 1, 3)],
    )


def test_history_repair_removes_only_replayed_batches(spark, odd_dir, tmp_path):
    replayed_ids = [
        row.batch_id
        for row in replayed_batches(spark, odd_dir, str(tmp_path)).collect()
    ]
    repaired = VersionedTables(spark, str(tmp_path)).read("edge_history")
    assert replayed_ids
    assert_same_rows(
        repaired,
        read_stored_edges(spark, odd_dir).filter(~F.col("batch_id").isin(replayed_ids)),
    )
    assert audit.find_replays(repaired).isEmpty()
