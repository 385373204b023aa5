"""Tests for event-time parsing and window assignment."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bazaargraph.functions.clock import HOUR, truncate_to_hour, period_index, utc_date
from bazaargraph.operators.events import action_counts, timed_events, with_event_time
from tests.support import assert_same_rows, timestamp_at, event, make_events_df

TEN_O_CLOCK = datetime(2025, 3, 9, 10)
TIMESTAMP_CASES = {
    "2025-03-09T10:00:00": TEN_O_CLOCK,
    "2025-03-09T10:00:00Z": TEN_O_CLOCK,
    "2025-03-09T15:30:00+05:30": TEN_O_CLOCK,
    "2025-03-09T06:00:00.5-04:00": TEN_O_CLOCK.replace(microsecond=500_000),
    "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    "2024-02-29T00:00:00.000001": datetime(2024, 2, 29, microsecond=1),
    "2025-02-29T00:00:00": None,
    "2025-03-09T24:00:00": None,
    "2025-03-09T10:00:60": None,
    "2025-03-09T10:00:00.1234567": None,
    "2025-03-09T10:00:00.": None,
    "2025-03-09T10:00:00+0100": None,
    "2025-03-09T10:00:00 UTC": None,
    "2025-03-09T10:00:00\n": None,
    " 2025-03-09T10:00:00": None,
    "2025-03-09 10:00:00": None,
    "2025-3-9T10:00:00": None,
    "2025-03-09": None,
    "": None,
    None: None,
}

OFFSETS = st.integers(-14 * 60, 14 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
INSTANTS = st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=OFFSETS)


def read(spark, raw_timestamps, strict=False):
    events = make_events_df(spark, [event(timestamp=text) for text in raw_timestamps])
    return with_event_time(events, strict).select("timestamp", "event_time")


def test_parses_only_valid_iso_timestamps(spark):
    assert_same_rows(read(spark, TIMESTAMP_CASES), TIMESTAMP_CASES.items())


@given(st.lists(INSTANTS, min_size=20))
def test_timestamps_round_trip_with_any_utc_offset(spark, instants):
    expected = [(instant.isoformat(), instant.astimezone(UTC)) for instant in instants]
    assert_same_rows(read(spark, [text for text, _ in expected]), expected)


def test_strict_parsing_rejects_invalid_timestamp_but_allows_null(spark):
    assert_same_rows(read(spark, [None], strict=True), [(None, None)])
    with pytest.raises(PySparkException, match="unreadable event time: soon"):
        read(spark, ["soon"], strict=True).collect()


def test_period_index_is_negative_before_epoch(spark):
    parsed = read(spark, ["1969-12-31T23:59:59", "1970-01-01T00:00:00"])
    assert_same_rows(
        parsed.select(period_index("event_time", HOUR), utc_date("event_time")),
        [(-1, date(1969, 12, 31)), (0, date(1970, 1, 1))],
    )


def test_truncate_to_hour_preserves_hour_in_dst_gap(spark):
    events = make_events_df(spark, [event(landed_at=datetime(2025, 3, 9, 2, 45))])
    assert_same_rows(
        events.select(truncate_to_hour(F.col("landed_at"))),
        [(datetime(2025, 3, 9, 2),)],
    )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    events = [
        event(0),
        event(29.999999),
        event(30),
        event(30, action_type=None),
        event(None),
    ]
    assert_same_rows(
        action_counts(timed_events(make_events_df(spark, events))),
        [
            (timestamp_at(0), timestamp_at(30), "AIME", 2),
            (timestamp_at(30), timestamp_at(60), "AIME", 1),
            (timestamp_at(30), timestamp_at(60), None, 1),
        ],
    )
