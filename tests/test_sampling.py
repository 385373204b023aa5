"""Tests for edge sampling and the dashboard graph preview built from the sample."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from bazaargraph.operators import sampling
from bazaargraph.operators.dashboard import build_graph_preview
from bazaargraph.operators.sampling import sample_rows
from bazaargraph.plans.dashboard import (
    RESOLVE_ENDPOINTS_SQL,
    dashboard_subgraph,
    sample_edges,
)
from bazaargraph.sources.drawing import to_dot
from bazaargraph.sources.tables import read_stored_edges
from bazaargraph.sources.versions import VersionedTables
from tests.support import assert_same_rows, make_graph, collect_rows, run_sql


@pytest.mark.parametrize("n_rows", [0, 249, 250, 251])
def test_sample_size_is_capped_at_250_rows(spark, n_rows):
    df = spark.range(n_rows).select(F.nullif(F.col("id") % 7, F.lit(0)).alias("value"))
    sample = collect_rows(sample_rows(df).drop("draw_order"))
    assert len(sample) == min(n_rows, 250)
    assert Counter(sample) <= Counter(collect_rows(df))


def test_sample_depends_on_seed_but_not_on_partitioning(spark, odd_dir):
    sample_counts = Counter(collect_rows(sample_edges(spark, odd_dir)))
    repartitioned_df = (
        read_stored_edges(spark, odd_dir)
        .repartition(5, "dst")
        .sortWithinPartitions("src")
    )
    assert (
        Counter(collect_rows(sample_rows(repartitioned_df).drop("draw_order")))
        == sample_counts
    )
    assert (
        Counter(collect_rows(sample_rows(repartitioned_df, seed=1).drop("draw_order")))
        != sample_counts
    )
    assert sample_counts <= Counter(collect_rows(repartitioned_df))


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    kind = F.col("id") % 3
    value = (
        F.when(kind == 0, 0)
        .when(kind == 1, F.floor(F.col("id") / 60))
        .otherwise(F.col("id"))
    )
    df = spark.range(30_000).select(kind.alias("kind"), value.alias("value"))
    sample_counts = Counter(
        row.kind for seed in range(6) for row in sample_rows(df, seed=seed).collect()
    )
    assert [sample_counts[kind] for kind in range(3)] == pytest.approx(
        [500] * 3, abs=60
    )


def test_prefilter_reduces_shuffle_input_without_changing_sample(spark, monkeypatch):
    value = F.when(
        F.col("id") % 3 > 0, F.floor(F.col("id") / (1 + F.col("id") % 2 * 50))
    )
    df = spark.range(200_000).select(value.alias("value"))
    assert (
        sampling._with_a_chance(df, 250, 42).filter("value IS NOT NULL").count()
        < 10_000
    )
    sample = collect_rows(sample_rows(df))
    monkeypatch.setattr(sampling, "_with_a_chance", lambda df, n, seed: df)
    assert_same_rows(sample_rows(df), sample)


def test_preview_contains_exactly_the_sampled_edges(spark, odd_dir, tmp_path):
    preview_edges = dashboard_subgraph(spark, odd_dir, str(tmp_path)).collect()
    tables = VersionedTables(spark, str(tmp_path))
    sample = collect_rows(tables.read("drawn_edges"))
    endpoints = {
        row[0]: row[1:] for row in collect_rows(run_sql(odd_dir, RESOLVE_ENDPOINTS_SQL))
    }

    assert len(sample) == 250
    assert Counter(sample) <= Counter(
        collect_rows(read_stored_edges(spark, odd_dir).drop("batch_id"))
    )
    assert_same_rows(
        [
            ((preview_edge.src, preview_edge.dst), preview_edge.n_drawn)
            for preview_edge in preview_edges
        ],
        Counter(edge[:2] for edge in sample).items(),
    )
    for preview_edge in preview_edges:
        assert (preview_edge.src, preview_edge.dst, preview_edge.label) in sample
        assert (preview_edge.src_type, preview_edge.src_color) == endpoints[
            preview_edge.src
        ][1:]
        assert (preview_edge.dst_type, preview_edge.dst_color) == endpoints[
            preview_edge.dst
        ][1:]
    vertex_ids = {
        vertex_id
        for edge in sample
        for vertex_id in edge[:2]
        if endpoints[vertex_id][0]
    }
    assert_same_rows(
        tables.read("vertices"),
        [(vertex_id, *endpoints[vertex_id][1:]) for vertex_id in vertex_ids],
    )


def test_preview_exports_to_graphviz_dot(spark):
    graph = make_graph(spark, [('a"b', "USER")], [('a"b', None, "AIME")])
    assert to_dot(build_graph_preview(graph).arrows).splitlines()[3:-1] == [
        r'  0 [label="a\"b", fillcolor=skyblue];',
        '  1 [label="(none)", fillcolor=gray];',
        '  0 -> 1 [label="AIME"];',
    ]


def test_preview_is_empty_until_both_vertices_and_edges_exist(spark):
    preview = build_graph_preview(make_graph(spark, [], [("u1", "p1", "AIME")]))
    assert all(df.isEmpty() for df in preview)
