"""Test that rerunning a job after new files arrive processes each new event exactly once."""

import json
import os

import pyarrow.parquet as pq
import pytest

from bazaargraph.plans import JOBS
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    event,
    get_reference_sql,
    write_tables,
)

SECONDS_PER_DAY = 86_400

# SQL expressions that derive the number of processed events from each job's output.
EVENT_COUNT_EXPRS = {
    "stream_action_counts": "sum(n_events)",
    "marketplace_end_to_end": "if(n_interactions = 2 * n_counted, n_counted, -1)",
    "action_count_updates": "sum(n_events)",
    "late_data_counts": "sum(n_events)",
    "scan_rate_limited": "n_events",
    "stream_event_dedup": "count(*)",
    "stream_new_links": "count(*)",
}


def make_event_tables(indices, pace=SECONDS_PER_DAY / 3):
    """Build rows for both event tables, with one event and a distinct user per index."""
    events = {n: event(n * pace, user_id=f"u{n}") for n in indices}
    return {
        "market_events": [
            {"file_id": n, "landed_at": timestamp_at(n * pace), **events[n]}
            for n in events
        ],
        "event_files": [
            (f"{n}.json", timestamp_at(n * pace), json.dumps(events[n])) for n in events
        ],
    }


def add_file(data_dir, tables, file_name, age):
    for table, rows in tables.items():
        path = data_dir / f"{table}.parquet" / file_name
        pq.write_table(make_arrow_table(table, rows), path)
        os.utime(path, (age, age))


@pytest.mark.parametrize("name", EVENT_COUNT_EXPRS)
@pytest.mark.parametrize(
    "first", [[0, 1, 2, 3], [3, 0, 2, 1]], ids=["in order", "out of order"]
)
def test_files_added_between_runs_are_processed_exactly_once(
    spark, tmp_path, name, first
):
    data_dir = write_tables(tmp_path, make_event_tables(first), n_files=2)
    options = (
        {} if name in ("action_count_updates", "late_data_counts") else {"max_files": 1}
    )

    def run_and_count_events():
        result = JOBS[name](spark, data_dir, str(tmp_path / "output"), **options)
        return result.selectExpr(EVENT_COUNT_EXPRS[name]).first()[0]

    assert run_and_count_events() == 4
    add_file(tmp_path, make_event_tables([9, 4, 6]), "a b.parquet", age=0)
    add_file(tmp_path, make_event_tables([5, 8, 7]), "c.parquet", age=10**9)
    assert [run_and_count_events(), run_and_count_events()] == [10, 10]


def test_day_split_across_two_runs_is_logged_once(spark, tmp_path):
    name = "action_count_updates"
    data_dir = write_tables(tmp_path, make_event_tables([0, 1], pace=10))
    JOBS[name](spark, data_dir, str(tmp_path / "output"))
    add_file(tmp_path, make_event_tables([2, 3], pace=10), "more.parquet", age=9)
    resumed_df = JOBS[name](spark, data_dir, str(tmp_path / "output"))
    assert_matches_sql(resumed_df, data_dir, get_reference_sql(name))


def test_rewritten_input_file_raises_error(spark, tmp_path):
    data_dir = write_tables(tmp_path, make_event_tables([0]))
    JOBS["stream_event_dedup"](spark, data_dir, str(tmp_path / "output"))
    add_file(tmp_path, make_event_tables(range(9)), "0.parquet", age=9)
    with pytest.raises(ValueError, match="rewritten"):
        JOBS["stream_event_dedup"](spark, data_dir, str(tmp_path / "output"))


def test_late_event_handling_is_independent_of_shuffle_partitions(spark, odd_dir):
    def run_action_counts(n_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        return JOBS["stream_action_counts"](session, odd_dir, max_files=1)

    assert_same_rows(run_action_counts(2), run_action_counts(30))
