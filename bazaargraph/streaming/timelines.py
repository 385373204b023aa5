"""Sessions, intent outcomes and rate alerts that stay exact with arbitrarily late events.

No watermark could safely evict such state, and keying it by user would skew a bot's entire history
into one task. Instead, each job logs a small aggregate of every batch and recomputes only the time
ranges affected by new events.

Compaction clusters the log by ``cell``, a key that combines a time slot and a user hash bucket. A
batch reads only the data pages that contain its cells, so one very late event costs one page read.
"""

from abc import abstractmethod
from collections.abc import Sequence
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaargraph.functions.clock import period_index
from bazaargraph.operators import timelines
from bazaargraph.operators.joins import lookup_join
from bazaargraph.schema import LINK_KEYS
from bazaargraph.sources.batch_tables import UpsertTable
from bazaargraph.sources.scratch import cached, passing_tables
from bazaargraph.streaming.job import StreamJob

_USER_BUCKETS = 256

# Maximum number of cell ids to collect to the driver. The ids are coarsened until they fit.
_MAX_CELLS = 20_000

# Maximum number of range predicates used to cover those cells in the scan filter.
_MAX_RANGES = 64

# Sessions are clustered by the period of this many slots in which they end. Sessions that span at
# least this many slots use the sentinel value instead.
_PERIOD_SLOTS = 16
_LONG_SESSION_SLOT = -(2**50)


def _compute_cell_id(slot: Column) -> Column:
    return (
        slot * _USER_BUCKETS + F.pmod(F.hash("user_id"), F.lit(_USER_BUCKETS))
    ).alias("cell")


def _build_cell_range_filter(cells: DataFrame) -> Column:
    """Build a bounded-size filter that covers every given ``cell`` and skips the widest gaps."""
    for shift in count(0, 4):
        coarse_cells = (
            cells.select(F.shiftright("cell", shift)).distinct().limit(_MAX_CELLS + 1)
        )
        cell_ids = sorted(coarse_cells.toArrow().column(0).to_pylist())
        if len(cell_ids) <= _MAX_CELLS:
            break
    gaps = [gap for gap in pairwise(cell_ids) if gap[1] - gap[0] > 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = [
        *cell_ids[:1],
        *(end for gap in sorted(widest_gaps) for end in gap),
        *cell_ids[-1:],
    ]
    ranges = [
        f"(cell >= {first << shift}L AND cell < {(last + 1) << shift}L)"
        for first, last in zip(bounds[::2], bounds[1::2])
    ]
    return F.expr(" OR ".join(ranges) or "false")


class _TimeSlotLog:
    """A log clustered by time ``slot``, so that a batch reads only the time ranges it affects."""

    def __init__(self, spark: SparkSession, output: str, columns: str) -> None:
        schema = f"{columns}, slot bigint, cell bigint"
        self._log = UpsertTable(
            spark, f"{output}/timeline", schema, keys=(), cluster_by="cell"
        )

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows to the log and return them as stored."""
        self._log.upsert(df.select("*", _compute_cell_id(F.col("slot"))), batch_id)
        return self._log.changed_by(batch_id).drop("cell")

    def earlier(self, batch_id: int, slots: DataFrame) -> DataFrame:
        """Return rows logged before ``batch_id`` that match the given keys and ``slot`` values."""
        cells = slots.select(_compute_cell_id(F.col("slot")))
        df = self._log.read(batch_id).filter(
            _build_cell_range_filter(cells) if batch_id else F.lit(False)
        )
        return lookup_join(df.drop("cell"), slots, slots.columns, "left_semi")


def _explode_slot_range(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last)).alias("slot")


class _BoundedWindowJob(StreamJob):
    """A job whose result at a given time depends only on the same key's rows within ``reach``.

    Each batch is evaluated with previously logged rows from the same and adjacent slots. Rows at
    the boundary of that range may lack context and produce a less complete result than the stored
    one, so the table's merge rules must keep the more complete result.
    """

    keys: Sequence[str]
    summary_columns: str

    def __init__(
        self, spark: SparkSession, output: str, table: UpsertTable, reach: int
    ) -> None:
        super().__init__(spark, output, table)
        self.reach = reach
        self._timeline = _TimeSlotLog(spark, output, self.summary_columns)

    @abstractmethod
    def summarize(self, events: DataFrame) -> DataFrame:
        """Reduce a batch to the ``summary_columns``, which include ``event_time``."""

    @abstractmethod
    def evaluate(self, summaries: DataFrame) -> DataFrame:
        """Compute the output rows from the summaries of any number of batches."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        summary = self.summarize(batch).withColumn(
            "slot", period_index("event_time", self.reach)
        )
        new_df = self._timeline.add(summary, batch_id)
        slots = new_df.select(
            *self.keys, _explode_slot_range(F.col("slot") - 1, F.col("slot") + 1)
        )
        history_df = self._timeline.earlier(batch_id, slots.distinct())
        with passing_tables(self.spark):
            self.table.upsert(self.evaluate(new_df.union(history_df)), batch_id)


class IntentOutcomes(_BoundedWindowJob):
    """Matches purchase intents to subsequent purchases. An intent is ``abandoned`` until matched."""

    keys = LINK_KEYS
    summary_columns = (
        "user_id string, product_id string, event_time timestamp, is_purchase boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        conversion_window: int = timelines.CONVERSION_WINDOW,
    ) -> None:
        table = UpsertTable(
            spark,
            f"{output}/intents",
            "user_id string, product_id string, intent_time timestamp, purchase_time timestamp",
            keys=[*LINK_KEYS, "intent_time"],
            merge={"purchase_time": F.min},
        )
        super().__init__(spark, output, table, reach=conversion_window)

    def summarize(self, events: DataFrame) -> DataFrame:
        return timelines.get_intents_and_purchases(events)

    def evaluate(self, summaries: DataFrame) -> DataFrame:
        return timelines.match_intents_to_purchases(summaries, self.reach)

    def result(self) -> DataFrame:
        return self.table.read().withColumn("abandoned", F.isnull("purchase_time"))


class RateAlerts(_BoundedWindowJob):
    """Tracks the first alert and peak load of users who reach ``limit`` events within ``window``."""

    keys = ("user_id",)
    summary_columns = "user_id string, event_time timestamp, n_events bigint"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: int = timelines.BURST_WINDOW,
        limit: int = timelines.BURST_EVENTS,
    ) -> None:
        table = UpsertTable(
            spark,
            f"{output}/alerts",
            "user_id string, first_alert timestamp, peak_load bigint",
            self.keys,
            merge={"first_alert": F.min, "peak_load": F.max},
        )
        super().__init__(spark, output, table, reach=window)
        self._limit = limit

    def summarize(self, events: DataFrame) -> DataFrame:
        return timelines.count_user_events_by_timestamp(events)

    def evaluate(self, summaries: DataFrame) -> DataFrame:
        return timelines.detect_rate_alerts(summaries, self.reach, self._limit)


class UserSessions(StreamJob):
    """Sessionizes events by user.

    A late event may extend a session or merge two. The rebuilt session replaces the originals.
    """

    def __init__(
        self, spark: SparkSession, output: str, gap: int = timelines.SESSION_GAP
    ) -> None:
        schema = (
            "user_id string, session_start timestamp, session_end timestamp, "
            "n_events bigint, n_products bigint, n_purchases bigint, replaced boolean, cell bigint"
        )
        slot_agg_schema = (
            "user_id string, product_id string, first_time timestamp, last_time timestamp, "
            "n_events bigint, n_purchases bigint"
        )
        self._keys = ["user_id", "session_start"]
        table = UpsertTable(
            spark, f"{output}/sessions", schema, self._keys, cluster_by="cell"
        )
        super().__init__(spark, output, table)
        self._timeline = _TimeSlotLog(spark, output, slot_agg_schema)
        self._gap = gap

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_df = self._timeline.add(
            timelines.aggregate_session_slots(batch, self._gap), batch_id
        )
        if not self.table.batch_ids():
            self.table.upsert(self._sessions(new_df), batch_id)
            return
        with cached(self._sessions_near(new_df, batch_id)) as affected:
            slots = affected.select(
                "user_id", _explode_slot_range(*self._session_slots())
            )
            rebuilt = self._sessions(
                new_df.union(self._timeline.earlier(batch_id, slots))
            )
            # Mark each affected session as replaced, unless a rebuilt one has the same start time.
            versions = rebuilt.unionByName(affected.withColumn("replaced", F.lit(True)))
            aggregates = [
                F.min_by(name, "replaced").alias(name) for name in versions.columns[2:]
            ]
            self.table.upsert(versions.groupBy(*self._keys).agg(*aggregates), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().filter(~F.col("replaced")).drop("replaced", "cell")

    def _sessions(self, slot_aggregates: DataFrame) -> DataFrame:
        start, end = self._session_slots()
        is_long = end - start >= _PERIOD_SLOTS - 1
        period = F.when(is_long, _LONG_SESSION_SLOT).otherwise(
            F.floor(end / _PERIOD_SLOTS)
        )
        sessions = timelines.sessionize(slot_aggregates, self._gap)
        return sessions.select(
            "*", F.lit(False).alias("replaced"), _compute_cell_id(period)
        )

    def _session_slots(self) -> tuple[Column, Column]:
        return period_index("session_start", self._gap), period_index(
            "session_end", self._gap
        )

    def _sessions_near(self, slot_aggregates: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored sessions within one slot of new activity by the same user.

        Sessions only grow, so if one stored version matches, all later versions match too.
        """
        slot = F.col("slot")
        first = F.floor((slot - 1) / _PERIOD_SLOTS)
        periods = F.explode(F.array(first, first + 1, F.lit(_LONG_SESSION_SLOT))).alias(
            "period"
        )
        keys_df = (
            slot_aggregates.select("user_id", slot).distinct().select("*", periods)
        )
        keys_df = keys_df.select("user_id", slot, _compute_cell_id(F.col("period")))
        start, end = self._session_slots()

        def filter_nearby_sessions(sessions: DataFrame) -> DataFrame:
            joined = lookup_join(
                sessions.filter(_build_cell_range_filter(keys_df)),
                keys_df,
                ["user_id", "cell"],
            )
            return (
                joined.filter((start <= slot + 1) & (end >= slot - 1))
                .drop("slot")
                .distinct()
            )

        return self.table.read(batch_id, filter_nearby_sessions).filter(
            ~F.col("replaced")
        )
