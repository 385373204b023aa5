"""Headline metrics that are refreshed after every micro-batch."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaargraph.functions.values import all_not_null
from bazaargraph.functions.vertex_types import type_rank
from bazaargraph.operators.dashboard import ENTITY_COUNTS, HEADLINE_COUNTS
from bazaargraph.operators.graph import explode_entities
from bazaargraph.operators.sketches import build_hll_sketch
from bazaargraph.schema import ID_FIELDS, VERTEX_TYPES
from bazaargraph.sources.batch_tables import BatchLog
from bazaargraph.streaming.job import AppendJob

_HEADLINE_COLUMNS = ", ".join(f"{name} bigint" for name in HEADLINE_COUNTS)


def _sum_headline_counts(df: DataFrame) -> DataFrame:
    return df.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in HEADLINE_COUNTS]
    )


class ExactHeadlineCounts(AppendJob):
    """Computes the four dashboard counts from streamed history records in ``as_records`` format.

    A later row can promote an id to a higher-precedence type. For each of the three precedence
    levels, the job therefore counts the ids whose type is at that level or above. These cumulative
    counts never decrease, and their differences give the counts per type.
    """

    output_mode = "update"
    has_large_state = True
    _EDGE_LEVEL = len(VERTEX_TYPES)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(
            spark, output, BatchLog(spark, f"{output}/headline", _HEADLINE_COLUMNS)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_edge = F.col("kind") == "edge"
        vertex_levels = F.sequence(
            type_rank(F.col("label")), F.lit(len(VERTEX_TYPES) - 1)
        )
        levels = F.when(is_edge, F.array(F.lit(self._EDGE_LEVEL))).otherwise(
            vertex_levels
        )
        entries = stream.filter(is_edge | F.col("label").isin(*VERTEX_TYPES)).select(
            F.when(~is_edge, F.col("id")).alias("id"), F.explode(levels).alias("level")
        )
        # Vertex entries never change, so each is emitted once. The edge count is emitted on growth.
        n_edges = F.count_if(F.col("level") == self._EDGE_LEVEL).alias("n_edges")
        return entries.groupBy("id", "level").agg(n_edges).dropDuplicates()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        level = F.col("level")
        new_id_counts = [F.count_if(level == n) for n in range(self._EDGE_LEVEL)]
        deltas = [
            current - previous for previous, current in pairwise([0, *new_id_counts])
        ]
        combined = self.table.latest(before=batch_id).union(
            batch.agg(*deltas, F.max("n_edges"))
        )
        headline = combined.agg(
            *[F.sum(name).alias(name) for name in ENTITY_COUNTS],
            F.coalesce(F.max("n_interactions"), F.lit(0)).alias("n_interactions"),
        )
        self.table.append(headline, batch_id)

    def result(self) -> DataFrame:
        return _sum_headline_counts(self.table.latest())


class ApproxHeadlineCounts(AppendJob):
    """Estimates the four dashboard counts directly from events.

    The state is three HyperLogLog sketches and one counter. An id that appears as two vertex types
    is counted in both, and null ids are ignored.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(
            spark, output, BatchLog(spark, f"{output}/headline", _HEADLINE_COLUMNS)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        estimates = [
            F.hll_sketch_estimate(build_hll_sketch(field))
            for field in ID_FIELDS.values()
        ]
        return stream.agg(*estimates, 2 * F.count("*")).toDF(*HEADLINE_COUNTS)

    def result(self) -> DataFrame:
        return _sum_headline_counts(self.table.latest())


class HeavyHitterVertices(AppendJob):
    """Finds ids with at least ``share`` of their vertex type's events, using one sketch per type.

    The count error is at most a quarter of that share. A reporting threshold of ``0.75 * share``
    therefore includes every heavy hitter and excludes every id below ``0.5 * share``.
    """

    output_mode = "complete"
    # The error of Spark's frequent-items sketch is at most 3.5 * row count / number of counters.
    _ERROR_FACTOR = 3.5

    def __init__(self, spark: SparkSession, output: str, share: float = 0.002) -> None:
        table = BatchLog(
            spark, f"{output}/heavy", "type string, id string, n_events bigint"
        )
        super().__init__(spark, output, table)
        self._share = share

    def transform(self, stream: DataFrame) -> DataFrame:
        max_reported = math.ceil(2 / self._share)
        max_tracked = math.ceil(4 * self._ERROR_FACTOR / self._share)
        top_k = F.call_function(
            "approx_top_k", "id", F.lit(max_reported), F.lit(max_tracked)
        )
        return (
            explode_entities(stream)
            .filter(all_not_null("id"))
            .groupBy("type")
            .agg(F.count("*").alias("n_all"), top_k.alias("leaders"))
            .select("type", "n_all", F.inline("leaders").alias("id", "n_events"))
            .filter(F.col("n_events") >= 0.75 * self._share * F.col("n_all"))
        )

    def result(self) -> DataFrame:
        return self.table.latest()
