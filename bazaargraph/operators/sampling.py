"""Deterministic fixed-size sampling, independent of row order and partitioning.

Each copy of each row gets an exponentially distributed arrival time, and the earliest arrivals are
sampled. Duplicates are counted rather than numbered: the inter-arrival time before the i-th of c
copies is an exponential variate divided by c - i + 1 (Rényi, 1953).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaargraph.functions.values import hash_uniform

# Size and seed of the dashboard's edge sample.
SAMPLE_SIZE = 250
SAMPLE_SEED = 42

# Bounds the bucket count table, which passes through a single-partition window and is broadcast.
_N_BUCKETS = 2**14


def _gap(columns: Sequence[str], seed: int) -> Column:
    """Return the inter-arrival time before the ``copy``-th of a row's ``copies`` occurrences."""
    return -F.log(hash_uniform([*columns, "copy"], seed)) / (
        F.col("copies") - F.col("copy") + 1
    )


def _with_a_chance(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Prune rows that arrive too late to be among the first ``n``, before they are shuffled.

    The deadline is set so that 2n + 100 arrivals are expected, and the probability of fewer than n
    is below 1e-40. A row's duplicate count is at most the size of its hash bucket, which gives a
    lower bound on its arrival time.
    """
    bucketed = df.withColumn("bucket", F.pmod(F.hash(*df.columns), F.lit(_N_BUCKETS)))
    target_fraction = (2 * n + 100) / F.sum("copies").over(Window.partitionBy())
    buckets = (
        bucketed.groupBy("bucket")
        .agg(F.count("*").alias("copies"), F.lit(1).cast("long").alias("copy"))
        .withColumn(
            "deadline",
            F.when(target_fraction < 1, -F.log1p(-target_fraction)).otherwise(
                float("inf")
            ),
        )
    )
    is_candidate = _gap(df.columns, seed) <= F.col("deadline")
    return (
        bucketed.join(F.broadcast(buckets), "bucket")
        .filter(is_candidate)
        .select(*df.columns)
    )


def sample_rows(
    df: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, or return all rows if there are fewer.

    Each row's arrival time is returned as ``draw_order``. Only the ``n`` distinct rows with the
    earliest first arrivals can be sampled, so at most n^2 copies are ever generated.
    """
    columns = df.columns
    interarrival_time = _gap(columns, seed)
    candidates = (
        _with_a_chance(df, n, seed)
        .groupBy(*columns)
        .agg(F.count("*").alias("copies"), F.lit(1).cast("long").alias("copy"))
        .orderBy(interarrival_time, *columns)
        .limit(n)
    )
    return (
        candidates.withColumn(
            "copy", F.explode(F.sequence("copy", F.least("copies", F.lit(n))))
        )
        .withColumn(
            "draw_order",
            F.sum(interarrival_time).over(Window.partitionBy(*columns).orderBy("copy")),
        )
        .orderBy("draw_order", *columns)
        .limit(n)
        .select(*columns, "draw_order")
    )
