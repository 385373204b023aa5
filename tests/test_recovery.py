"""Test that results stay correct when a stream crashes after any write or an executor is lost."""

import pytest
from pyspark.errors import StreamingQueryException

from bazaargraph.plans import JOBS
from bazaargraph.plans.dashboard import LANDED_HEADLINE_SQL
from bazaargraph.plans.windows import ACTION_COUNT_BOUNDS_SQL
from bazaargraph.sources import scratch
from bazaargraph.sources.batch_tables import BatchLog
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    get_reference_sql,
)

EXACT_STREAMS = [
    "event_stream_ingest",
    "stream_event_dedup",
    "action_count_updates",
    "stream_sliding_sales",
    "stream_hourly_leaders",
    "stream_graph_history",
    "graph_history_resume",
    "stream_dashboard_refresh",
    "degree_table_upsert",
    "product_catalog_upsert",
    "stream_user_sessions",
    "stream_intent_outcomes",
    "stream_rate_alerts",
    "stream_new_links",
]


@pytest.fixture
def run_with_crashes(spark, odd_dir, tmp_path, monkeypatch):
    """Return a runner that crashes and restarts a job after each write in its second micro-batch."""
    original_append = BatchLog.append

    def append_and_crash(log, df, batch_id):
        is_new = original_append(log, df, batch_id)
        if is_new and batch_id == 1:
            raise OSError("simulated crash")
        return is_new

    def run(job_name):
        options = {} if job_name == "action_count_updates" else {"max_files": 3}
        for attempt in range(8):
            try:
                result = JOBS[job_name](spark, odd_dir, str(tmp_path), **options)
            except StreamingQueryException as exc:
                assert "simulated crash" in str(exc)
            else:
                assert attempt > 0, "the job never reached a second batch"
                return result
        pytest.fail("restarts make no progress")

    monkeypatch.setattr(BatchLog, "append", append_and_crash)
    return run


@pytest.mark.parametrize("name", EXACT_STREAMS)
def test_stream_output_is_exactly_once_across_restarts(run_with_crashes, odd_dir, name):
    assert_matches_sql(run_with_crashes(name), odd_dir, get_reference_sql(name))


def test_streaming_counts_drop_only_late_events(run_with_crashes, odd_dir):
    rows = collect_rows(run_with_crashes("stream_action_counts"))
    counts = {(start, action): n for start, _, action, n in rows}
    assert len(counts) == len(rows)
    for start, action, n_on_time, n_total in collect_rows(
        run_sql(odd_dir, ACTION_COUNT_BOUNDS_SQL)
    ):
        assert n_on_time <= counts.pop((start, action), 0) <= n_total
    assert not counts


def test_end_to_end_job_recovers_both_streams(run_with_crashes, odd_dir):
    headline = run_with_crashes("marketplace_end_to_end").first()
    assert_same_rows([headline[:4]], run_sql(odd_dir, LANDED_HEADLINE_SQL))
    _, _, on_time_counts, total_counts = zip(
        *collect_rows(run_sql(odd_dir, ACTION_COUNT_BOUNDS_SQL))
    )
    assert sum(on_time_counts) <= headline.n_counted <= sum(total_counts)


@pytest.mark.parametrize("name", ["approx_live_metrics", "approx_heavy_vertices"])
def test_sketches_survive_a_restart(run_with_crashes, spark, odd_dir, name):
    assert_same_rows(run_with_crashes(name), JOBS[name](spark, odd_dir))


@pytest.mark.parametrize(
    "name", ["dense_core", "connected_components", "offer_price_history"]
)
def test_job_recovers_from_executor_loss(spark, odd_dir, monkeypatch, name):
    original_store = scratch._store
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def store_and_simulate_executor_loss(df, path):
        stored_df = original_store(df, path)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_and_simulate_executor_loss)
    assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, get_reference_sql(name))
