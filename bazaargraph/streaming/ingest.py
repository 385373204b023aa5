"""Streaming jobs that ingest events into a table, with or without deduplication."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from bazaargraph.functions.clock import SECOND
from bazaargraph.functions.values import all_not_null
from bazaargraph.operators.events import with_event_time
from bazaargraph.schema import EVENT_FIELDS, EVENT_SCHEMA, LINK_KEYS
from bazaargraph.sources.batch_tables import BatchLog
from bazaargraph.streaming.job import AppendJob


def _arrival_order_key() -> Column:
    """Return a numeric sort key that orders by ``landed_at``, then ``file_id``.

    Spark can use hash aggregation for the minimum of a number, but has to sort for a struct.
    """
    seconds = F.expr("landed_at - TIMESTAMP_NTZ '1970-01-01'").cast("decimal(18,6)")
    return (seconds * SECOND).cast("decimal(18,0)") * F.lit(Decimal(2**64)) + F.col(
        "file_id"
    )


def _with_running_counts(events: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Union the events with a running count per key of ``keys_df``, for use in update mode.

    Only keys and counts are kept as state. Unlike ``dropDuplicates``, counting partially
    aggregates the duplicates of a hot key before the shuffle.
    """
    key_counts = keys_df.groupBy(*keys_df.columns).agg(F.count("*").alias("n_seen"))
    return events.unionByName(key_counts, allowMissingColumns=True)


def _get_first_arrivals(
    batch: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the earliest-arriving event for each new key.

    A key is new if its running count equals its event count in this batch.
    """
    first = F.min_by(F.struct(*columns), _arrival_order_key()).alias("first")
    is_new = (F.max("n_seen") == F.count_if(F.isnull("n_seen"))).alias("is_new")
    return batch.groupBy(*keys).agg(first, is_new).filter("is_new").select("first.*")


class EventIngest(AppendJob):
    """Appends every event to a table, with its ``event_time``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = StructType([*EVENT_SCHEMA, StructField("event_time", TimestampType())])
        super().__init__(spark, output, BatchLog(spark, f"{output}/events", schema))

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_event_time(stream)


class EventDedup(AppendJob):
    """Deduplicates events, keeping the first occurrence. Batches must be in arrival order.

    Duplicates can arrive arbitrarily late, so the state keeps a digest of every distinct event.
    """

    output_mode = "update"
    has_large_state = True

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = StructType([StructField("file_id", LongType()), *EVENT_SCHEMA])
        super().__init__(spark, output, BatchLog(spark, f"{output}/events", schema))

    def transform(self, stream: DataFrame) -> DataFrame:
        # Adding zero normalizes a price of -0.0 to 0.0, so that both get the same digest.
        fields = F.struct(*EVENT_FIELDS).withField("price", F.col("price") + 0.0)
        hashed_events = stream.withColumn(
            "digest", F.unhex(F.sha2(F.to_json(fields), 256))
        )
        return _with_running_counts(hashed_events, hashed_events.select("digest"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(
            _get_first_arrivals(batch, ["digest"], self.table.schema.names), batch_id
        )


class NewLinks(AppendJob):
    """Appends the first event of each user-product pair that has no edge in ``known``.

    ``known`` is a stream of edges without a rate limit. They are loaded into state in the first
    batch and never reread, so the cost of a later batch depends only on its own events.
    """

    output_mode = "update"
    has_large_state = True

    def __init__(self, spark: SparkSession, output: str, known: DataFrame) -> None:
        schema = "user_id string, product_id string, file_id bigint, action_type string"
        super().__init__(spark, output, BatchLog(spark, f"{output}/links", schema))
        self._known = known.select("src", "dst")

    def transform(self, stream: DataFrame) -> DataFrame:
        links = stream.filter(all_not_null(*LINK_KEYS))
        return _with_running_counts(
            links, links.select(*LINK_KEYS).union(self._known.dropna())
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(
            _get_first_arrivals(batch, LINK_KEYS, self.table.schema.names), batch_id
        )
