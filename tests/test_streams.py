"""Tests for streaming job behavior across micro-batches."""

from datetime import datetime
from threading import Timer

import pytest
from pyspark.errors import StreamingQueryException

from bazaargraph.operators.events import action_counts, timed_events
from bazaargraph.plans.ingestion import stream_event_dedup
from bazaargraph.session import holding
from bazaargraph.sources.batch_tables import PAGE_ROWS
from bazaargraph.sources.landing import stream_events
from bazaargraph.sources.tables import stream_table
from bazaargraph.streaming.application import Marketplace
from bazaargraph.streaming.graph import GraphWriter
from bazaargraph.streaming.ingest import EventDedup, EventIngest
from bazaargraph.streaming.timelines import (
    IntentOutcomes,
    RateAlerts,
    UserSessions,
    _TimeSlotLog,
)
from bazaargraph.streaming.upserts import VertexRegistry
from bazaargraph.streaming.windows import (
    ActionCounts,
    HourlyTopProducts,
    write_to_console,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    event,
    make_events_df,
    make_graph,
    write_landing_files,
    add_arrival_metadata,
    write_tables,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def batches(spark, tmp_path):
    """Return a factory that writes event lists to landing files and streams one per micro-batch."""
    return lambda *files: stream_events(
        spark, write_landing_files(tmp_path / "landing", *files), max_files=1
    )


def test_micro_batch_reads_at_most_twenty_files(spark, tmp_path, output):
    landing_dir = write_landing_files(
        tmp_path / "landing", *[[event(n), event(n)] for n in range(45)]
    )
    job = EventIngest(spark, output).catch_up(stream_events(spark, landing_dir))
    assert_same_rows(
        job.table.read().groupBy("batch_id").count(), [(0, 40), (1, 40), (2, 10)]
    )


def test_action_counts_emit_updated_totals_and_evict_closed_windows(
    spark, batches, output
):
    event_times = [[5, 10], [190], [15], [20, 125, None], [300], [301]]
    job = ActionCounts(spark, output)
    query = job.start(
        batches(*[map(event, batch) for batch in event_times]), availableNow=True
    )
    query.awaitTermination()
    expected_updates = [(0, 2), (180, 1), (0, 3), (120, 1), (300, 1), (300, 2)]
    for batch_id, (start, total) in enumerate(expected_updates):
        updates = job.table.changed_by(batch_id).select("window_start", "n_events")
        assert_same_rows(updates, [(timestamp_at(start), total)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_pre_epoch_event_is_late_only_after_watermark_advances(spark, batches, output):
    pre_epoch = event(timestamp="1970-01-01T00:00:00+01:00")
    job = ActionCounts(spark, output).catch_up(
        batches([pre_epoch, event()], [event()], [pre_epoch])
    )
    assert_same_rows(
        job.result().select("window_start", "n_events"),
        [(datetime(1969, 12, 31, 23), 1), (timestamp_at(0), 2)],
    )


def test_open_window_state_survives_restart(spark, batches, output, capsys):
    long_action = "a" * 80
    ActionCounts(spark, output).catch_up(batches([event(1, action_type=long_action)]))
    resumed = ActionCounts(spark, output, console=True)
    resumed.catch_up(batches([event(2, action_type=long_action)]))
    assert_same_rows(
        resumed.result(), [(timestamp_at(0), timestamp_at(30), long_action, 2)]
    )
    assert f"|{long_action}|2 " in capsys.readouterr().out


@pytest.mark.parametrize("limit, n_shown", [(None, 30), (25, 25)])
def test_console_shows_updated_totals_up_to_optional_row_limit(
    spark, batches, output, capsys, limit, n_shown
):
    job = ActionCounts(spark, output, console=True, console_rows=limit)
    job.catch_up(batches([event(30 * n) for n in range(30)]))
    assert capsys.readouterr().out.count("AIME") == n_shown


def test_write_to_console_emits_updated_rows(batches):
    counts = action_counts(timed_events(batches([event(0), event(40)], [event(1)])))
    query = write_to_console(counts, availableNow=True)
    query.awaitTermination()
    assert [progress.sink.numOutputRows for progress in query.recentProgress] == [2, 1]


def test_graph_writer_computes_degrees_per_batch_and_skips_empty_batches(
    spark, batches, output
):
    edge_counts = []

    def count_edges(graph, batch_id):
        edge_counts.append((batch_id, graph.edges.count()))

    job = GraphWriter(spark, output, on_batch=count_edges)
    job.catch_up(batches([event(), event()], [], [event(None)]))
    assert edge_counts == [(0, 4), (2, 2)]
    assert job.history.vertices.batch_ids() == job.history.edges.batch_ids() == [0, 2]
    product_degrees = (
        job.degrees.read().filter("id = 'p1'").select("batch_id", "in_degree")
    )
    assert_same_rows(product_degrees, [(0, 4), (2, 2)])


def stop_after_write(spark, output, stream, checkpoint_dir=None):
    """Write the stream's first batch, then crash before it is committed to the checkpoint."""

    def crash(graph, batch_id):
        raise OSError("simulated crash")

    with pytest.raises(StreamingQueryException, match="simulated crash"):
        GraphWriter(spark, output, on_batch=crash).catch_up(stream, checkpoint_dir)


def test_restart_skips_already_written_batch(spark, batches, output):
    stream = batches(
        [event(), event(), event(user_id=None, action_type="")], [event(seller_id="")]
    )
    stop_after_write(spark, output, stream)
    job = GraphWriter(spark, output)
    query = job.start(stream, availableNow=True)
    query.awaitTermination()
    assert [
        (progress.batchId, progress.numInputRows) for progress in query.recentProgress
    ] == [(0, 0), (1, 1)]
    default_edges = [("u1", "p1", "AIME"), ("s1", "p1", "PROPOSE")]
    null_src_edges = [(None, "p1", None), (None, "p1", "PROPOSE")]
    assert_same_rows(job.result(), default_edges * 3 + null_src_edges)


def test_restart_rebuilds_input_stream_state(spark, batches, output, tmp_path):
    stream = batches([event()], [event(), event(user_id="u2")]).dropDuplicates(
        ["user_id"]
    )
    checkpoint_dir = str(tmp_path / "progress")
    stop_after_write(spark, output, stream, checkpoint_dir)
    job = GraphWriter(spark, output).catch_up(stream, checkpoint_dir)
    assert_same_rows(job.result().select("src"), [("u1",), ("s1",), ("u2",), ("s1",)])


def test_previews_show_twenty_rows_with_highest_degree_first(
    spark, batches, output, capsys
):
    events = [event(user_id=f"u{n}", product_id=f"p{n % 25}") for n in range(26)]
    previews = (
        GraphWriter(spark, output, console=True).catch_up(batches(events)).previews(0)
    )
    assert [df.count() for df in previews.values()] == [20] * 5
    assert previews["in_degree"].first() == ("p0", 4)
    assert previews["out_degree"].first() == ("s1", 26)
    assert capsys.readouterr().out.count("Batch 0: ") == 5


@pytest.mark.parametrize("order, is_copied", [(1, False), (-1, True)])
def test_replay_copies_events_only_when_out_of_order(spark, tmp_path, order, is_copied):
    events = add_arrival_metadata(
        [event(0), event(1), event(0), event(2), event(1), event(2)]
    )
    data_dir = write_tables(tmp_path, {"market_events": events[::order]}, n_files=3)
    deduplicated = stream_event_dedup(
        spark, data_dir, str(tmp_path / "output"), max_files=2
    )
    assert_same_rows(deduplicated.select("file_id"), [(0,), (1,), (3,)])
    assert any(tmp_path.glob("output/replay/released/*/*.parquet")) == is_copied


def test_new_checkpoint_is_rejected_for_table_with_existing_batches(
    spark, batches, output, tmp_path
):
    stream = batches([event()])
    EventIngest(spark, output).catch_up(stream)
    with pytest.raises(ValueError, match="has no record"):
        EventIngest(spark, output).catch_up(stream, str(tmp_path / "other-progress"))


def test_dedup_state_store_defaults_to_rocksdb_unless_overridden(spark, output):
    key = "spark.sql.streaming.stateStore.providerClass"
    assert "RocksDB" in EventDedup(spark, output).settings(output)[key]
    session = spark.newSession()
    session.conf.set(key, "own.Provider")
    assert EventDedup(session, output).settings(output)[key] == "own.Provider"


def test_dedup_state_is_keyed_by_digest_only(spark, tmp_path, output):
    events = add_arrival_metadata(
        event(n % 5, user_city="long " * 1000) for n in range(12)
    )
    data_dir = write_tables(tmp_path, {"market_events": events}, n_files=3)
    job = EventDedup(spark, output)
    query = job.start(
        stream_table(spark, data_dir, "market_events", 1), availableNow=True
    )
    query.awaitTermination()
    assert_same_rows(job.result().select("file_id"), zip(range(5)))
    # Events and their counts are only consistent if both come from the same file listing.
    assert (
        len(query.lastProgress.sources) == len(query.lastProgress.stateOperators) == 1
    )
    with holding(spark, job.settings(output)):
        state = spark.read.format("statestore").load(f"{output}/_progress")
        state_summary = state.selectExpr("length(key.digest)", "value.*")
        assert_same_rows(state_summary, [(32, n) for n in (3, 3, 2, 2, 2)])


def test_job_restores_session_config(spark, batches, output):
    original_conf = spark.conf.getAll
    ActionCounts(spark, output).catch_up(batches([event()]))
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("failing", ["counts", "graph"])
def test_failure_in_either_stream_stops_both(
    spark, tmp_path, output, monkeypatch, failing
):
    def fail_write(batch_df, batch_id):
        raise OSError("disk full")

    application = Marketplace(
        spark, str(tmp_path / "landing"), output, str(tmp_path / "progress")
    )
    monkeypatch.setattr(getattr(application, failing), "write_batch", fail_write)
    write_landing_files(tmp_path / "landing", [event()])
    with pytest.raises(StreamingQueryException, match="disk full"):
        application.run()
    assert not spark.streams.active


def test_application_stops_on_request_and_resumes(spark, tmp_path, output):
    landing_dir = write_landing_files(
        tmp_path / "landing", [event(0)], [event(1)], [event(2)]
    )
    application = Marketplace(spark, landing_dir, output, str(tmp_path / "progress"))
    Timer(1, application.stop).start()
    application.run(max_files=1)
    assert not spark.streams.active
    application.run(availableNow=True)
    assert_same_rows(application.headline(), [(1, 1, 1, 6, 3)])


def test_late_events_merge_sessions_and_update_session_start(spark, batches, output):
    job = UserSessions(spark, output)
    job.catch_up(
        batches([event(3600), event(7200, product_id="p2"), event(9000.000001)])
    )
    assert job.result().count() == 3
    job.catch_up(
        batches([event(5400, action_type="ACHAT")], [event(1800, product_id=None)])
    )
    assert_same_rows(
        job.result().drop("user_id"),
        [
            (timestamp_at(1800), timestamp_at(7200), 4, 2, 1),
            (timestamp_at(9000.000001), timestamp_at(9000.000001), 1, 1, 0),
        ],
    )


def test_intents_match_purchases_regardless_of_arrival_order(spark, batches, output):
    intents = [event(seconds, action_type="VOUT") for seconds in (-1, 0, 100, 3601)]
    early_batch, late_batch = (
        [event(seconds, action_type="ACHAT")] for seconds in (3600, 50)
    )
    job = IntentOutcomes(spark, output).catch_up(batches(early_batch, intents))
    assert job.result().filter("abandoned").count() == 2
    assert_same_rows(
        job.catch_up(batches(late_batch))
        .result()
        .select("intent_time", "purchase_time"),
        [
            (timestamp_at(-1), timestamp_at(50)),
            (timestamp_at(0), timestamp_at(50)),
            (timestamp_at(100), timestamp_at(3600)),
            (timestamp_at(3601), None),
        ],
    )


def test_late_event_can_trigger_rate_alert(spark, batches, output):
    job = RateAlerts(spark, output).catch_up(batches([event(235), *[event(265)] * 9]))
    assert job.result().isEmpty()
    assert_same_rows(
        job.catch_up(batches([event(235.000001)])).result(),
        [("u1", timestamp_at(265), 10)],
    )


def count_scanned_rows(df):
    """Execute the query and return the number of rows read by its file scans."""
    plan = df._jdf.queryExecution().executedPlan()
    df.collect()
    leaves = plan.collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_late_event_lookup_scans_only_matching_log_pages(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    log = _TimeSlotLog(session, output, "user_id string")
    for batch_id in range(18):
        batch_df = session.range(10_000 * batch_id, 10_000 * (batch_id + 1), 1, 1)
        batch_df = batch_df.selectExpr(
            "string(id % 1000) AS user_id", "id div 1000 AS slot"
        )
        log.add(batch_df, batch_id)
    lookup_keys = session.sql(
        "VALUES ('7', 0L), ('7', -9999L), ('8', 179L) AS (user_id, slot)"
    )
    matches = log.earlier(18, lookup_keys)
    assert count_scanned_rows(matches) <= 4 * PAGE_ROWS
    assert_same_rows(matches, [("7", 0), ("8", 179)])


def test_late_event_extends_day_long_session(spark, batches, output):
    session_events = [event(1500 * n) for n in range(60)]
    job = UserSessions(spark, output).catch_up(
        batches(session_events, [event(10**6)], [event(-1800)])
    )
    assert_same_rows(
        job.result().select("session_start", "session_end", "n_events"),
        [
            (timestamp_at(-1800), timestamp_at(1500 * 59), 61),
            (timestamp_at(10**6), timestamp_at(10**6), 1),
        ],
    )


def test_product_reenters_top_k_with_cumulative_total(spark, batches, output):
    stream = batches(
        *[
            [event(product_id=product) for product in products]
            for products in ("a", "bb", "aa")
        ]
    )
    job = HourlyTopProducts(spark, output, k=1).catch_up(stream)
    assert_same_rows(job.table.read(before=2), [(timestamp_at(0), 1, "b", 4)])
    assert_same_rows(job.result(), [(timestamp_at(0), 1, "a", 6)])


def test_vertex_registry_merge_is_idempotent(spark, output):
    registry = VertexRegistry(spark, output)
    registry.open_with(make_graph(spark, [("u1", "USER"), ("u2", "USER")], []).vertices)
    events = make_events_df(spark, [event(seller_id=None)] * 2)
    expected = [
        ("u1", "returning", 2, 0),
        ("u2", "inactive", 0, 0),
        ("p1", "new", 2, None),
    ]
    for _ in range(2):
        registry.merge(events)
        assert_same_rows(registry.result().drop("type"), expected)


def test_vertex_missing_from_later_load_becomes_inactive(spark, output):
    registry = VertexRegistry(spark, output)
    registry.open_with(make_graph(spark, [("u1", "USER"), ("u2", "USER")], []).vertices)
    for user in ("u1", "u2"):
        registry.merge(
            make_events_df(
                spark, [event(user_id=user, product_id=None, seller_id=None)]
            )
        )
    expected = [("u1", "inactive", 0, 0), ("u2", "returning", 1, 0)]
    assert_same_rows(registry.result().drop("type"), expected)
