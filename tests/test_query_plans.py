"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from bazaargraph.plans import JOBS
from bazaargraph.sources import scratch


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job_name):
        JOBS[job_name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, n_scans, n_shuffles",
    [
        ("graph_edges", 1, 0),
        ("graph_vertices", 1, 1),
        ("vertex_degrees", 1, 1),
        ("batch_degrees", 1, 1),
        ("collapse_edges", 1, 1),
        ("action_counts_backfill", 1, 1),
        ("approx_price_quantiles", 1, 1),
        ("scan_csv_history", 2, 0),
    ],
)
def test_plan_has_no_redundant_scans_or_shuffles(plan_of, name, n_scans, n_shuffles):
    plan = plan_of(name)
    assert count_plan_nodes(plan, "Scan") == n_scans
    assert count_plan_nodes(plan, "Exchange") == n_shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_sampling_filters_before_shuffle_and_avoids_global_sort(plan_of):
    plan = plan_of("sample_edges")
    assert count_plan_nodes(plan, "Scan") == 2
    assert count_plan_nodes(plan, "BroadcastHashJoin") == 1
    assert count_plan_nodes(plan, "TakeOrderedAndProject") == 2
    assert not re.search("rangepartitioning|Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["seller_affinity", "dense_core", "hop_distances"])
def test_iterations_do_not_reshuffle_cached_links(spark, small_dir, monkeypatch, name):
    original_store, plans = scratch._store, []

    def explain_and_store(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_store", explain_and_store)
    JOBS[name](spark, small_dir)
    node_names = " ".join(re.findall(r"^[ :+-]*(\w+)", "\n".join(plans), re.MULTILINE))
    cache_consumers = re.findall(
        r"(\w+) (?:Project |Filter )*InMemoryTableScan", node_names
    )
    assert set(cache_consumers) == {"SortMergeJoin"}


def test_scan_prunes_unused_columns(plan_of):
    expected_schema = (
        "ReadSchema: struct<user_id:string,product_id:string,seller_id:string>"
    )
    assert expected_schema in plan_of("vertex_degrees")


def test_filters_are_pushed_down_to_scan(plan_of):
    pushed_filters = re.search(
        "PushedFilters: .*", plan_of("top_products_by_category")
    )[0]
    assert (
        "EqualTo(action_type,ACHAT)" in pushed_filters
        and "IsNotNull(user_id)" in pushed_filters
    )


@pytest.mark.parametrize("name", ["top_connected_vertices", "trending_products"])
def test_rankings_apply_window_group_limit_before_and_after_shuffle(plan_of, name):
    assert count_plan_nodes(plan_of(name), "WindowGroupLimit") == 2


def test_event_times_are_parsed_once(plan_of):
    assert (
        sum("RLIKE" in line for line in plan_of("action_counts_backfill").splitlines())
        == 1
    )
