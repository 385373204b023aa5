"""Jobs that land, parse, validate and deduplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaargraph.operators.events import (
    lateness_by_hour,
    validate_lines,
    with_event_time,
)
from bazaargraph.plans.common_sql import LANDED_EVENTS_CTE, STORED_EVENTS_CTE
from bazaargraph.schema import EVENT_FIELDS
from bazaargraph.sources.landing import (
    MAX_FILES,
    split_file_lines,
    read_events,
    stream_stored_files,
    write_events,
)
from bazaargraph.sources.quarantine import ValidatedEventStore
from bazaargraph.sources.replay import BacklogReplay, Replay
from bazaargraph.sources.scratch import new_scratch_path
from bazaargraph.sources.tables import read_table, read_stored_events
from bazaargraph.streaming.ingest import EventDedup, EventIngest


def event_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored events as JSON landing files for the streaming jobs, and read them back."""
    landing_dir = output or new_scratch_path(spark, "landing")
    write_events(read_stored_events(spark, data_dir), landing_dir)
    return read_events(spark, landing_dir)


EVENT_LANDING_SQL = "SELECT * EXCLUDE (file_id, landed_at) FROM market_events"


def event_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Stream the JSON landing files into a table of parsed events with their event time."""
    job = EventIngest(spark, output or new_scratch_path(spark, "ingest"))
    return job.catch_up(stream_stored_files(spark, data_dir, max_files)).result()


EVENT_STREAM_INGEST_SQL = (
    f"WITH {LANDED_EVENTS_CTE} SELECT * EXCLUDE (file_name, record) FROM landed"
)


def scan_rate_limited(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Ingest the landing file backlog in three micro-batches, and return batch and event counts."""
    output = output or new_scratch_path(spark, "ingest")
    backlog = BacklogReplay(
        spark, data_dir, f"{output}/landing", max_files, n_batches=3
    )
    ingested_events = EventIngest(spark, output).replay(backlog).table.read()
    return ingested_events.agg(
        F.count_distinct("batch_id").alias("n_batches"), F.count("*").alias("n_events")
    )


SCAN_RATE_LIMITED_SQL = f"""
WITH {LANDED_EVENTS_CTE} SELECT least(count(*), 3) AS n_batches, count(*) AS n_events FROM landed"""


def event_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store valid landed events, quarantine invalid ones, and count validation results per file."""
    event_store = ValidatedEventStore(
        spark, output or new_scratch_path(spark, "validation")
    )
    event_store.store(
        validate_lines(split_file_lines(read_table(spark, data_dir, "event_files")))
    )
    return event_store.verdict_counts()


EVENT_VALIDATION_SQL = f"""
WITH {LANDED_EVENTS_CTE}
SELECT file_name,
       CASE WHEN record IS NULL THEN 'malformed'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN (user_id <> '' AND product_id <> '' AND seller_id <> '') IS NOT TRUE
                THEN 'missing_id'
            WHEN (action_type IN ('AIME', 'VOUT', 'ACHAT')) IS NOT TRUE THEN 'bad_action'
            WHEN price IS NULL AND json_type(record, '$.price') <> 'NULL' THEN 'bad_price'
            ELSE 'ok' END AS verdict,
       count(*) AS n_events
FROM landed GROUP BY ALL"""


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored event's raw timestamp and parsed event time (null if invalid)."""
    events = with_event_time(read_stored_events(spark, data_dir))
    return events.select("file_id", "timestamp", "event_time")


PARSE_EVENT_TIME_SQL = (
    f'WITH {STORED_EVENTS_CTE} SELECT file_id, "timestamp", event_time FROM stored'
)


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Deduplicate the event stream, keeping the first arrival of each event."""
    output = output or new_scratch_path(spark, "dedup")
    event_replay = Replay(
        spark, data_dir, "market_events", EVENT_FIELDS, f"{output}/replay", max_files
    )
    return EventDedup(spark, output).replay(event_replay).result()


STREAM_EVENT_DEDUP_SQL = """
SELECT * EXCLUDE (landed_at) FROM market_events
QUALIFY row_number() OVER (
    PARTITION BY "timestamp", user_id, user_city, product_id, product_cat, seller_id, action_type,
                 price
    ORDER BY landed_at, file_id) = 1"""


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly event lateness and how many late events the streaming counts may drop."""
    return lateness_by_hour(read_stored_events(spark, data_dir))


LATE_EVENT_REPORT_SQL = f"""
WITH {STORED_EVENTS_CTE}, placed AS (
    SELECT landed_at, event_time, max(event_time) OVER (
        ORDER BY landed_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM stored
)
SELECT date_trunc('hour', landed_at) AS landed_hour, count(*) AS n_events,
       count(*) FILTER (event_time IS NULL) AS n_untimed,
       count(*) FILTER (event_time < front) AS n_behind,
       count(*) FILTER (time_bucket(INTERVAL 30 SECOND, event_time) + INTERVAL 90 SECOND <= front)
           AS n_late,
       greatest(max(epoch_us(front) - epoch_us(event_time)), 0) AS max_behind_micros
FROM placed GROUP BY ALL"""
