"""Windowed streaming aggregations. Each batch writes only the groups that it updated."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaargraph.functions.clock import HOUR, MINUTE
from bazaargraph.functions.values import revenue
from bazaargraph.operators.events import (
    LATENESS,
    WINDOW,
    aggregate_stream_windows,
    timed_events,
    aggregate_windows,
    with_watermark,
)
from bazaargraph.operators.ranking import PREVIEW_ROWS, get_top_k_per_group
from bazaargraph.operators.sales import filter_purchases
from bazaargraph.session import get_shuffle_partitions
from bazaargraph.sources.batch_tables import BatchLog, UpsertTable
from bazaargraph.sources.scratch import cached
from bazaargraph.streaming.job import AppendJob, UpsertJob

_WINDOW_COLUMNS = "window_start timestamp, window_end timestamp"
_COUNT_COLUMNS = f"{_WINDOW_COLUMNS}, action_type string, n_events bigint"
_COUNT_KEYS = ("window_start", "window_end", "action_type")

# The largest ``numRows`` that Spark's console sink accepts.
_ALL_ROWS = 2**31 - 1


def _get_state_partitions(spark: SparkSession) -> int:
    """Return a small partition count for state that grows with open windows, not event volume.

    The scan tasks pre-aggregate the counts, and each state partition writes files in every batch.
    """
    return math.isqrt(get_shuffle_partitions(spark))


def write_to_console(
    stream: DataFrame,
    mode: str = "update",
    n_rows: int | None = None,
    **trigger: str | bool,
) -> StreamingQuery:
    """Print each micro-batch without truncating values, optionally limited to ``n_rows`` rows."""
    writer = stream.writeStream.format("console").outputMode(mode)
    writer = writer.options(truncate=False, numRows=n_rows or _ALL_ROWS)
    return (writer.trigger(**trigger) if trigger else writer).start()


class ActionCounts(UpsertJob):
    """Counts actions per window, evicting a window's state after the ``lateness`` watermark delay.

    With ``console``, each batch's updated totals are also printed, newest window first and limited
    to ``console_rows`` if set.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: int = WINDOW,
        lateness: int = LATENESS,
        console: bool = False,
        console_rows: int | None = None,
    ) -> None:
        table = UpsertTable(spark, f"{output}/counts", _COUNT_COLUMNS, _COUNT_KEYS)
        super().__init__(spark, output, table)
        self._window = window
        self._lateness = lateness
        self._console = console
        self._console_rows = console_rows

    def width(self) -> int:
        return _get_state_partitions(self.spark)

    def transform(self, stream: DataFrame) -> DataFrame:
        aggs = [F.count("*").alias("n_events")]
        events = timed_events(stream)
        return aggregate_stream_windows(
            events, ["action_type"], aggs, self._window, self._lateness
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)
        if self._console:
            print(f"Batch {batch_id}: changed window totals")
            changed = self.table.changed_by(batch_id).orderBy(F.desc("window_start"))
            changed.show(self._console_rows or changed.count(), truncate=False)


class DailyCountLog(AppendJob):
    """Logs the running totals updated on each arrival date, dropping events for closed windows.

    Spark starts dropping a window's events one batch after it sees the event time that moves the
    watermark past that window. A day whose events arrive in two runs takes two batches.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        table = BatchLog(
            spark, f"{output}/updates", f"landed_date date, {_COUNT_COLUMNS}"
        )
        super().__init__(spark, output, table)

    def width(self) -> int:
        return _get_state_partitions(self.spark)

    def transform(self, stream: DataFrame) -> DataFrame:
        # Days are processed in order, so an updated group's latest arrival date is the batch's date.
        landed_date = F.max("landed_at").cast("date").alias("landed_date")
        aggs = [F.count("*").alias("n_events"), landed_date]
        return aggregate_stream_windows(
            timed_events(stream), ["action_type"], aggs, WINDOW, LATENESS
        )

    def result(self) -> DataFrame:
        daily_groups = self.table.read().groupBy("landed_date", *_COUNT_KEYS)
        return daily_groups.agg(F.max("n_events").alias("n_events"))

    def final_counts(self) -> DataFrame:
        """Return the latest logged total for each window and action."""
        return (
            self.table.read()
            .groupBy(*_COUNT_KEYS)
            .agg(F.max("n_events").alias("n_events"))
        )


class SlidingSales(UpsertJob):
    """Aggregates purchases and revenue per category over sliding windows.

    All late events are counted unless ``lateness`` sets a watermark, which also evicts old windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: int = 5 * MINUTE,
        slide: int = MINUTE,
        lateness: int | None = None,
    ) -> None:
        schema = (
            f"{_WINDOW_COLUMNS}, product_cat string, n_purchases bigint, revenue double"
        )
        keys = ("window_start", "window_end", "product_cat")
        super().__init__(
            spark, output, UpsertTable(spark, f"{output}/sales", schema, keys)
        )
        self._window = window
        self._slide = slide
        self._lateness = lateness

    def transform(self, stream: DataFrame) -> DataFrame:
        sales = with_watermark(timed_events(filter_purchases(stream)), self._lateness)
        aggs = [F.count("*").alias("n_purchases"), F.sum(revenue()).alias("revenue")]
        return aggregate_windows(
            sales, ["product_cat"], aggs, self._window, self._slide
        )


class HourlyTopProducts(UpsertJob):
    """Maintains the top ``k`` products by in-degree for each hour.

    Degrees only increase, so an hour's new top ``k`` can be computed from its previous top ``k``
    and the products updated by the batch. No other totals are reread.
    """

    has_large_state = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        k: int = PREVIEW_ROWS,
        lateness: int | None = None,
    ) -> None:
        schema = "hour_start timestamp, rank int, product_id string, in_degree bigint"
        table = UpsertTable(spark, f"{output}/board", schema, ("hour_start", "rank"))
        super().__init__(spark, output, table)
        self._k = k
        self._lateness = lateness

    def transform(self, stream: DataFrame) -> DataFrame:
        events = with_watermark(timed_events(stream, "product_id"), self._lateness)
        in_degree = (2 * F.count("*")).alias("in_degree")
        totals = aggregate_windows(events, ["product_id"], [in_degree], HOUR)
        return totals.select(
            F.col("window_start").alias("hour_start"), "product_id", "in_degree"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._board(batch)) as batch_top_k:
            hours = batch_top_k.select("hour_start").distinct()
            prev_top_k = self.table.read(
                batch_id, lambda df: df.join(hours, "hour_start", "semi")
            )
            candidates = prev_top_k.unionByName(batch_top_k).groupBy(
                "hour_start", "product_id"
            )
            totals = candidates.agg(F.max("in_degree").alias("in_degree"))
            self.table.upsert(self._board(totals), batch_id)

    def _board(self, totals: DataFrame) -> DataFrame:
        return get_top_k_per_group(
            totals, ["hour_start"], [F.desc("in_degree"), "product_id"], self._k
        )
