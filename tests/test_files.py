"""Tests for landing directories, quarantine and CSV history. All malformed input is synthetic."""

import json

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from bazaargraph.operators.events import validate_lines
from bazaargraph.plans.history import history_compaction
from bazaargraph.schema import EVENT_FIELDS
from bazaargraph.sources.history import GraphHistory
from bazaargraph.sources.landing import (
    decode_events,
    read_events,
    read_lines,
    write_events,
)
from bazaargraph.sources.quarantine import ValidatedEventStore
from bazaargraph.sources.versions import VersionedTables
from tests.support import (
    assert_same_rows,
    event,
    make_events_df,
    make_graph,
    collect_rows,
    write_files,
)

MALFORMED_RESULT = [(None, None)]
DECODE_CASES = {
    '{"user_id": "u", "price": 1}': [("u", 1.0)],
    '{"price": "12.5", "user_id": 7}': [("7", None)],
    '{"price": "NaN", "user_id": "u"}': [("u", None)],
    '{"price": {"amount": 1}, "user_id": true}': [("true", None)],
    '{"user_id": {"a":[1]}, "other": {"price": 2}}': [('{"a":[1]}', None)],
    '{"User_Id": "u", "price": 2.5}': [(None, 2.5)],
    '[{"user_id": "a", "price": "x"}, {"user_id": "b"}]': [("a", None), ("b", None)],
    '{"user_id": 1e3, "price": 1e3}': [("1e3", 1000.0)],
    '{"user_id": 12345678901234567890.5}': [("12345678901234567890.5", None)],
    '[{"user_id": "1.0\\": 2.0"}, {"user_id" : -0.50}]': [
        ('1.0": 2.0', None),
        ("-0.50", None),
    ],
    '{"user_id": {"price":[1E+2,"7"]}, "price": "1"}': [('{"price":[1E+2,"7"]}', None)],
    '{"user_id": "u"}],"closed":true} junk': MALFORMED_RESULT,
    '{"user_id": 01}': MALFORMED_RESULT,
    "[]": [],
    " \t": [],
    '{"user_id": "u", "pri': MALFORMED_RESULT,
    '{"user_id": "u"': MALFORMED_RESULT,
    '{"user_id": "u"} junk': MALFORMED_RESULT,
    '{"user_id": "u"}{"user_id": "v"}': MALFORMED_RESULT,
    '{"user_id": "u"}, "price": 1': MALFORMED_RESULT,
    '{"user_id": "u"},{"user_id": "v"}': MALFORMED_RESULT,
    "{'user_id': 'u'}": MALFORMED_RESULT,
    '[{"user_id": "u"}, 1]': MALFORMED_RESULT,
    '[{"user_id": "u"}, {"us': MALFORMED_RESULT,
    "null": MALFORMED_RESULT,
}


def test_decodes_valid_and_malformed_lines(spark):
    for line, expected in DECODE_CASES.items():
        lines = spark.sql("SELECT :line AS line", {"line": line})
        assert (
            collect_rows(decode_events(lines).select("user_id", "price")) == expected
        ), line


def test_malformed_lines_are_dropped_or_raise_by_parse_mode(spark, tmp_path):
    lines = read_lines(
        spark, write_files(tmp_path, {"a.json": '{"user_id": "u"}\n{}\njunk'})
    )
    assert_same_rows(
        decode_events(lines, "DROPMALFORMED").select("user_id"), [("u",), (None,)]
    )
    assert decode_events(lines.where("line <> 'junk'"), "FAILFAST").count() == 2
    with pytest.raises(PySparkException, match="malformed event: junk"):
        decode_events(lines, "FAILFAST").collect()


def test_write_events_appends_without_overwriting(spark, tmp_path):
    events = make_events_df(spark, [event(0), event(1, user_id="")])
    write_events(events, str(tmp_path))
    write_events(events, str(tmp_path))
    assert_same_rows(
        read_events(spark, str(tmp_path)),
        2 * collect_rows(events.select(*EVENT_FIELDS)),
    )


def test_invalid_events_are_quarantined_with_raw_line_and_first_error(spark, tmp_path):
    lines = {
        "ok": json.dumps(event(price=None)),
        "malformed": "{",
        "bad_time": json.dumps(event(None, user_id="")),
        "missing_id": json.dumps(event(user_id="", action_type="aime")),
        "bad_action": json.dumps(event(action_type=None, price="cheap")),
        "bad_price": json.dumps(event(price="12.5")),
    }
    landing_dir = write_files(
        tmp_path / "landing", {"a.json": "\n".join(lines.values())}
    )
    event_store = ValidatedEventStore(spark, str(tmp_path / "screened"))
    event_store.store(validate_lines(read_lines(spark, landing_dir)))
    assert_same_rows(event_store.accepted(), [("a.json", *event(price=None).values())])
    assert_same_rows(
        event_store.quarantined(),
        [
            ("a.json", line, verdict)
            for verdict, line in lines.items()
            if verdict != "ok"
        ],
    )


def test_rerunning_compaction_replaces_tables(spark, odd_dir, tmp_path):
    first_result = history_compaction(spark, odd_dir, str(tmp_path))
    assert_same_rows(history_compaction(spark, odd_dir, str(tmp_path)), first_result)
    assert VersionedTables(spark, str(tmp_path)).read("skipped").count() == 6


def test_history_round_trips_edge_case_ids_as_standard_csv(spark, tmp_path):
    ids = [
        "007",
        "NA",
        " padded ",
        'a,"b"',
        "a\\b",
        "two\nlines",
        "cr\r\nlf",
        "#1",
        "id",
        "😀",
    ]
    vertices = [(vertex_id, "USER") for vertex_id in ids]
    edges = [
        (None, None, None),
        ("src", "dst", "relationship"),
        *[(v, v, v) for v in ids],
    ]
    history = GraphHistory(spark, str(tmp_path))
    history.append(make_graph(spark, vertices, edges), 0)
    assert_same_rows(history.read().vertices.drop("batch_id"), vertices)
    assert_same_rows(history.read().edges.drop("batch_id"), edges)
    part_files = tmp_path.glob("vertices/batch_id=0/part-*.csv")
    pandas_df = pd.concat(
        pd.read_csv(path, dtype=str, keep_default_na=False) for path in part_files
    )
    assert sorted(pandas_df["id"]) == sorted(ids)


def test_history_excludes_batch_until_edges_are_written(spark, tmp_path):
    history = GraphHistory(spark, str(tmp_path))
    history.vertices.append(make_graph(spark, [("u1", "USER")], []).vertices, 0)
    assert history.read().vertices.isEmpty()
