"""Streaming and batch jobs that aggregate events by time window."""

from pyspark.sql import DataFrame, SparkSession

from bazaargraph.functions.clock import HOUR
from bazaargraph.operators.events import action_counts, timed_events
from bazaargraph.plans.common_sql import LANDED_EVENTS_CTE, STORED_EVENTS_CTE
from bazaargraph.sources.landing import MAX_FILES
from bazaargraph.sources.replay import DailyReplay, LandingReplay
from bazaargraph.sources.scratch import new_scratch_path
from bazaargraph.sources.tables import read_stored_events, stream_table
from bazaargraph.streaming.windows import (
    ActionCounts,
    DailyCountLog,
    HourlyTopProducts,
    SlidingSales,
)


def stream_action_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int = MAX_FILES,
    console: bool = False,
    console_rows: int | None = None,
) -> DataFrame:
    """Count each action per 30-second window on the JSON stream, with a one-minute watermark."""
    output = output or new_scratch_path(spark, "action-counts")
    job = ActionCounts(spark, output, console=console, console_rows=console_rows)
    return job.replay(
        LandingReplay(spark, data_dir, f"{output}/replay", max_files)
    ).result()


# Lower (on-time events) and upper (all events) bounds on the streaming count per window and action.
ACTION_COUNT_BOUNDS_SQL = f"""
WITH {LANDED_EVENTS_CTE}, placed AS (
    SELECT action_type, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start,
           max(event_time) OVER (ORDER BY landed_at, file_name
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS front
    FROM landed JOIN event_files USING (file_name)
)
SELECT window_start, action_type,
       count(*) FILTER (front IS NULL OR window_start + INTERVAL 90 SECOND > front) AS n_on_time,
       count(*) AS n_events
FROM placed WHERE window_start IS NOT NULL GROUP BY ALL"""


def action_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill action counts per 30-second window from the stored events, including late events."""
    return action_counts(timed_events(read_stored_events(spark, data_dir)))


ACTION_COUNTS_BACKFILL_SQL = f"""
WITH {STORED_EVENTS_CTE}
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, action_type,
       count(*) AS n_events
FROM timed GROUP BY ALL"""


def action_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each action per hour over the stored events."""
    return action_counts(timed_events(read_stored_events(spark, data_dir)), HOUR)


ACTION_COUNTS_HOURLY_SQL = f"""
WITH {STORED_EVENTS_CTE}
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, action_type,
       count(*) AS n_events
FROM timed GROUP BY ALL"""


def _build_daily_count_log(
    spark: SparkSession, data_dir: str, output: str | None
) -> DailyCountLog:
    output = output or new_scratch_path(spark, "count-updates")
    daily_replay = DailyReplay(
        spark, data_dir, ["timestamp", "action_type"], f"{output}/replay"
    )
    return DailyCountLog(spark, output).replay(daily_replay)


def action_count_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the stored events in daily batches and log the window counts each batch updates."""
    return _build_daily_count_log(spark, data_dir, output).result()


ACTION_COUNT_UPDATES_SQL = f"""
WITH {STORED_EVENTS_CTE}, horizons AS (
    SELECT CAST(landed_at AS DATE) AS landed_date,
           max(max(event_time)) OVER (
               ORDER BY CAST(landed_at AS DATE) ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
           ) - INTERVAL 1 MINUTE AS horizon
    FROM stored GROUP BY 1
), added AS (
    SELECT landed_date, window_start, window_start + INTERVAL 30 SECOND AS window_end, action_type,
           count(*) AS n_added
    FROM timed JOIN horizons ON landed_date = CAST(landed_at AS DATE)
    WHERE horizon IS NULL OR window_start + INTERVAL 30 SECOND > horizon GROUP BY ALL
)
SELECT * EXCLUDE (n_added),
       CAST(sum(n_added) OVER (PARTITION BY window_start, action_type ORDER BY landed_date)
            AS BIGINT) AS n_events
FROM added"""


def late_data_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a daily replay's final window counts, excluding events dropped by the watermark."""
    return _build_daily_count_log(spark, data_dir, output).final_counts()


LATE_DATA_COUNTS_SQL = f"""
SELECT window_start, window_end, action_type, max(n_events) AS n_events
FROM ({ACTION_COUNT_UPDATES_SQL}) GROUP BY ALL"""


def stream_sliding_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Aggregate purchases and revenue per category in five-minute windows sliding every minute."""
    job = SlidingSales(spark, output or new_scratch_path(spark, "sliding-sales"))
    return job.catch_up(
        stream_table(spark, data_dir, "market_events", max_files)
    ).result()


STREAM_SLIDING_SALES_SQL = f"""
WITH {STORED_EVENTS_CTE}
SELECT date_trunc('minute', event_time) - to_minutes(back) AS window_start,
       date_trunc('minute', event_time) + to_minutes(5 - back) AS window_end, product_cat,
       count(*) AS n_purchases, coalesce(sum(usable_price), 0) AS revenue
FROM (SELECT *, unnest(range(5)) AS back FROM timed WHERE action_type = 'ACHAT') GROUP BY ALL"""


def stream_hourly_leaders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain a streaming leaderboard of each hour's top 20 products by in-degree."""
    job = HourlyTopProducts(spark, output or new_scratch_path(spark, "hourly-leaders"))
    return job.catch_up(
        stream_table(spark, data_dir, "market_events", max_files)
    ).result()


STREAM_HOURLY_LEADERS_SQL = f"""
WITH {STORED_EVENTS_CTE}, totals AS (
    SELECT date_trunc('hour', event_time) AS hour_start, product_id, 2 * count(*) AS in_degree
    FROM timed WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT hour_start,
       CAST(row_number() OVER (PARTITION BY hour_start ORDER BY in_degree DESC, product_id) AS INT)
           AS rank,
       product_id, in_degree
FROM totals QUALIFY rank <= 20"""
