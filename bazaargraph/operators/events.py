"""Event-time parsing, windowed aggregation and validation of incoming events."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from bazaargraph.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    truncate_to_hour,
    parse_iso_timestamp,
    period_index,
)
from bazaargraph.functions.json_lines import (
    one_row_per_record,
    parse_line,
    parsed_records,
    with_records,
)
from bazaargraph.functions.values import blank_as_null, all_not_null
from bazaargraph.operators.ordering import with_preceding_max
from bazaargraph.schema import EVENT_FIELDS, EVENT_SCHEMA, ID_FIELDS, USER_ACTIONS

# Window duration for event counts, and the watermark delay for streaming counts.
WINDOW = 30 * SECOND
LATENESS = 1 * MINUTE

# Upper bound on how far a parseable timestamp can precede the Unix epoch.
_EPOCH_SHIFT = 1970 * 366 * DAY


def with_event_time(events: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``event_time``. Unparseable timestamps become null, or fail the job if ``strict``."""
    raw_time = F.col("timestamp")
    event_time = parse_iso_timestamp(raw_time)
    if strict:
        parse_error = F.raise_error(
            F.concat(F.lit("unreadable event time: "), raw_time)
        )
        event_time = F.when(raw_time.isNotNull(), F.coalesce(event_time, parse_error))
    return events.withColumn("event_time", event_time)


def timed_events(events: DataFrame, *required_cols: str) -> DataFrame:
    """Add ``event_time`` and drop rows where it or any of ``required_cols`` is null."""
    # explode blocks predicate pushdown, which would otherwise parse the timestamp twice.
    event_time = F.explode(F.array(parse_iso_timestamp(F.col("timestamp"))))
    return events.withColumn("event_time", event_time).filter(
        all_not_null("event_time", *required_cols)
    )


def with_watermark(events: DataFrame, lateness: int | None = LATENESS) -> DataFrame:
    """Set an event-time watermark with a delay of ``lateness`` microseconds; None disables it."""
    if lateness is None:
        return events
    return events.withWatermark("event_time", f"{lateness} microseconds")


def aggregate_windows(
    events: DataFrame,
    group_cols: Sequence[str],
    agg_exprs: Sequence[Column],
    duration: int,
    slide: int | None = None,
) -> DataFrame:
    """Aggregate batch or streaming events over epoch-aligned, end-exclusive event-time windows."""
    window = F.window(
        "event_time", f"{duration} microseconds", f"{slide or duration} microseconds"
    )
    grouped = events.groupBy(window, *group_cols).agg(*agg_exprs)
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return grouped.select(*bounds, *grouped.columns[1:])


def aggregate_stream_windows(
    events: DataFrame,
    group_cols: Sequence[str],
    agg_exprs: Sequence[Column],
    duration: int,
    lateness: int,
) -> DataFrame:
    """Run ``aggregate_windows`` on a stream, evicting each window ``lateness`` after its end.

    Spark's watermark starts at the Unix epoch and would drop earlier events, such as those from a
    reset clock, from the first batch on. Event times are therefore shifted forward by a whole
    number of windows, and the window bounds are shifted back afterwards.
    """
    offset = math.ceil(_EPOCH_SHIFT / duration) * duration

    def shift_time(name: str, micros: int) -> dict[str, Column]:
        return {name: F.timestamp_micros(F.unix_micros(name) + micros)}

    shifted = with_watermark(
        events.withColumns(shift_time("event_time", offset)), lateness
    )
    grouped = aggregate_windows(shifted, group_cols, agg_exprs, duration)
    return grouped.withColumns(
        shift_time("window_start", -offset) | shift_time("window_end", -offset)
    )


def action_counts(
    events: DataFrame,
    duration: int = WINDOW,
    group_cols: Sequence[str] = ("action_type",),
) -> DataFrame:
    """Count events per event-time window and action. Empty windows produce no rows."""
    return aggregate_windows(
        events, group_cols, [F.count("*").alias("n_events")], duration
    )


def _validation_status() -> Column:
    has_missing_id = F.array_contains(
        F.array(*[blank_as_null(field).isNull() for field in ID_FIELDS.values()]), True
    )
    is_valid_action = F.coalesce(F.col("action_type").isin(*USER_ACTIONS), F.lit(False))
    return (
        F.when(F.isnull("event"), "malformed")
        .when(parse_iso_timestamp(F.col("timestamp")).isNull(), "bad_time")
        .when(has_missing_id, "missing_id")
        .when(~is_valid_action, "bad_action")
        .when(F.col("price").isNull() & F.col("price_text").isNotNull(), "bad_price")
        .otherwise("ok")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(file_name, line)`` rows into one row per event, with its raw line and a ``verdict``.

    The verdict is the first failed check (malformed, bad_time, missing_id, bad_action, bad_price),
    or ok if all checks pass.
    """
    line = F.col("line")
    # Missing and wrongly typed prices both parse as null. Reparse ambiguous lines with the price
    # as a string to distinguish the two.
    needs_reparse = (F.size("records") > 1) | F.get("records", 0)["price"].isNull()
    reparsed = F.when(
        needs_reparse, parse_line(line, StructType().add("price", StringType()))
    )
    price_text = F.get(parsed_records(F.col("reread")), F.col("number"))["price"]
    return (
        with_records(lines, EVENT_SCHEMA)
        .withColumn("reread", reparsed)
        .transform(one_row_per_record, EVENT_SCHEMA, "event")
        .select("*", "event.*", price_text.alias("price_text"))
        .select("file_name", line, *EVENT_FIELDS, _validation_status().alias("verdict"))
    )


def lateness_by_hour(
    events: DataFrame, window_duration: int = WINDOW, lateness: int = LATENESS
) -> DataFrame:
    """Count out-of-order and late events per arrival hour, and report the maximum event-time lag.

    Lag is measured against the maximum event time of earlier arrivals. An event is late if its
    window ended at least ``lateness`` before that time.
    """
    arrivals = with_event_time(events).select("landed_at", "file_id", "event_time")
    with_max_time = with_preceding_max(
        arrivals, ["landed_at", "file_id"], "event_time", "front"
    )
    max_event_time = F.unix_micros("front")
    lag_micros = max_event_time - F.unix_micros("event_time")
    window_end = (period_index("event_time", window_duration) + 1) * window_duration
    return with_max_time.groupBy(
        truncate_to_hour(F.col("landed_at")).alias("landed_hour")
    ).agg(
        F.count("*").alias("n_events"),
        F.count_if(F.isnull("event_time")).alias("n_untimed"),
        F.count_if(lag_micros > 0).alias("n_behind"),
        F.count_if(window_end + lateness <= max_event_time).alias("n_late"),
        F.greatest(F.max(lag_micros), F.lit(0)).alias("max_behind_micros"),
    )
