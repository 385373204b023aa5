"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaargraph.session import get_shuffle_partitions
from bazaargraph.sources.scratch import materialize

# Target number of rows per key that each side of ``tiled_join`` contributes to a tile.
TILE_ROWS = 1000

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a narrow table for broadcast if its size bound ``max_rows`` is within the threshold."""
    return F.broadcast(df) if max_rows <= BROADCAST_ROWS else df


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    max_lookup_rows: int,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to a narrow ``lookup`` table.

    The lookup is broadcast if its size bound ``max_lookup_rows`` is small enough. Otherwise ``df``
    is salted by ``salt_by`` and each lookup row is replicated only to the salts present for its
    key, so adaptive query execution is not required. Salting scans ``df`` twice. Null keys never
    match.
    """
    if max_lookup_rows <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), key, how)
    salt = F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("_salt", salt)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with few rows per key, using null-safe keys.

    Adaptive query execution (AQE) broadcasts a side that is small at runtime, and otherwise splits
    skewed partitions across tasks. It will not split a join that shares its partitioning with an
    adjacent aggregation, which is the usual case for a plain equi-join to per-key totals.
    Null-safe keys are partitioned differently, so this join can always be split.

    AQE measures compressed sizes, which hides skew from duplicate rows, so deduplicate first.
    """
    keys = [keys] if isinstance(keys, str) else keys
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on a many-to-many key, where the output is larger than the input.

    Splitting by input size would leave all matches of a hot key in one task. Instead, that key's
    rows are hashed into bands on each side, and each pair of bands (a tile) gets its own join key.
    Each side is scanned twice, so pass DataFrames that are cheap to read.
    """
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    hot_keys = materialize(
        tagged_keys.groupBy(key)
        .agg(
            F.ceil(F.count_if("is_left") / tile_rows).alias("_left_bands"),
            F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("_right_bands"),
        )
        .filter(F.greatest("_left_bands", "_right_bands") > 1)
    )
    tile_keys = [key, "_left_band", "_right_band"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        n_bands = F.coalesce(F.col(f"_{side}_bands"), F.lit(1))
        n_other_bands = F.greatest(F.col(f"_{other_side}_bands"), F.lit(1))
        return (
            lookup_join(df, hot_keys, key, "left")
            .select(
                *df.columns,
                F.pmod(F.xxhash64(*df.columns), n_bands).alias(f"_{side}_band"),
                F.explode(F.sequence(F.lit(0), n_other_bands - 1)).alias(
                    f"_{other_side}_band"
                ),
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
        )

    joined = assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left").hint("merge"), tile_keys
    )
    return joined.drop("_left_band", "_right_band")
