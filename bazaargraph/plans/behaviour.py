"""Streaming jobs that track per-user behaviour."""

from pyspark.sql import DataFrame, SparkSession

from bazaargraph.plans.common_sql import STORED_EVENTS_CTE
from bazaargraph.sources.replay import Replay
from bazaargraph.sources.scratch import new_scratch_path
from bazaargraph.sources.tables import stream_table, stream_unthrottled
from bazaargraph.streaming.ingest import NewLinks
from bazaargraph.streaming.timelines import IntentOutcomes, RateAlerts, UserSessions


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Group each user's events into sessions with a 30-minute inactivity timeout."""
    job = UserSessions(spark, output or new_scratch_path(spark, "sessions"))
    return job.catch_up(
        stream_table(spark, data_dir, "market_events", max_files)
    ).result()


STREAM_USER_SESSIONS_SQL = f"""
WITH {STORED_EVENTS_CTE}, pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM timed WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, sum(if(pause > INTERVAL 30 MINUTE, 1, 0))
                  OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM pauses
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS n_events, count(DISTINCT product_id) AS n_products,
       count(*) FILTER (action_type = 'ACHAT') AS n_purchases
FROM numbered GROUP BY user_id, visit"""


def stream_intent_outcomes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Match each purchase intent to a purchase within one hour, or mark it as abandoned."""
    job = IntentOutcomes(spark, output or new_scratch_path(spark, "intents"))
    return job.catch_up(
        stream_table(spark, data_dir, "market_events", max_files)
    ).result()


STREAM_INTENT_OUTCOMES_SQL = f"""
WITH {STORED_EVENTS_CTE}
SELECT i.user_id, i.product_id, i.event_time AS intent_time, min(p.event_time) AS purchase_time,
       min(p.event_time) IS NULL AS abandoned
FROM timed i LEFT JOIN (FROM timed WHERE action_type = 'ACHAT') p
    ON p.user_id = i.user_id AND p.product_id = i.product_id
    AND p.event_time BETWEEN i.event_time AND i.event_time + INTERVAL 1 HOUR
WHERE i.action_type = 'VOUT' AND i.user_id IS NOT NULL AND i.product_id IS NOT NULL
GROUP BY 1, 2, 3"""


def stream_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Flag likely bots: users with ten or more events within 30 seconds."""
    job = RateAlerts(spark, output or new_scratch_path(spark, "rate-alerts"))
    return job.catch_up(
        stream_table(spark, data_dir, "market_events", max_files)
    ).result()


STREAM_RATE_ALERTS_SQL = f"""
WITH {STORED_EVENTS_CTE}, loads AS (
    SELECT user_id, event_time, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE 29999999 PRECEDING) AS n_recent
    FROM timed WHERE user_id IS NOT NULL
)
SELECT user_id, min(event_time) AS first_alert, max(n_recent) AS peak_load
FROM loads WHERE n_recent >= 10 GROUP BY user_id"""


def stream_new_links(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Emit one record for each user-product pair that is not in the edge history."""
    output = output or new_scratch_path(spark, "new-links")
    fields = ("user_id", "product_id", "action_type")
    events = Replay(
        spark, data_dir, "market_events", fields, f"{output}/replay", max_files
    )
    job = NewLinks(
        spark, output, known=stream_unthrottled(spark, data_dir, "edge_history")
    )
    return job.replay(events).result()


STREAM_NEW_LINKS_SQL = """
SELECT user_id, product_id, file_id, action_type
FROM market_events ANTI JOIN edge_history ON src = user_id AND dst = product_id
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY landed_at, file_id) = 1"""
