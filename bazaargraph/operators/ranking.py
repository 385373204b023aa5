"""Top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default number of rows in a preview or leaderboard.
PREVIEW_ROWS = 20


def preview_rows(
    df: DataFrame, n: int = PREVIEW_ROWS, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order``, without a full sort."""
    return (df.orderBy(*order) if order else df).limit(n)


def get_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based ``rank`` column.

    Spark applies the limit in every task before the shuffle (for ``k`` up to 1000 by default),
    so each task shuffles at most ``k`` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def max_by_weight(value_col: str, weight_col: str) -> Column:
    """Aggregate to the value with the highest weight. Ties go to the smallest value."""
    return F.min(F.struct((-F.col(weight_col)).alias("order"), F.col(value_col)))[
        value_col
    ]


def get_mode_per_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the most frequent non-null value per key, or null if there is none.

    Ties go to the smallest value.
    """
    counts = df.groupBy(key, value_col).agg(F.count(value_col).alias("count"))
    return counts.groupBy(key).agg(max_by_weight(value_col, "count").alias(value_col))
