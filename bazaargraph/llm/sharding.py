"""Partition a corpus into size-balanced shards of similar documents using a k-d tree on metadata.

The tree is built level by level from one narrow row per group of duplicate texts. Each leaf is a
shard, and each node covers ``n_leaves`` consecutive shard ids starting at ``shard``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, TimestampType

from bazaargraph.llm.corpus import unused_column_name, text_or_empty, with_row_key
from bazaargraph.operators.joins import broadcast_or_salted_join
from bazaargraph.operators.ordering import with_preceding_sum, with_row_number
from bazaargraph.sources.scratch import IterationCheckpointer, materialize

TARGET_BYTES = 256 * 2**20

# Bytes added to each document's text size.
ROW_OVERHEAD = 16

# Duplicate texts are co-located as long as they take up at most this fraction of a shard.
MAX_GROUP_FRACTION = 0.02


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (zero if null) plus the per-row overhead."""
    return F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD


def _coordinate(value: Column, data_type: DataType) -> Column:
    """Map a value to a double. Numbers, dates and timestamps keep their order; others are hashed."""
    if isinstance(data_type, DateType):
        value = F.unix_date(value)
    elif not isinstance(data_type, NumericType | TimestampType):
        value = F.hash(value)
    coordinate = value.cast("double")
    return F.when(F.abs(coordinate) < math.inf, coordinate)


def _half_range(axis: str) -> Column:
    """Return half the range of a coordinate, since the full range could overflow."""
    return F.coalesce(F.max(axis) / 2 - F.min(axis) / 2, F.lit(0.0))


def _split(points: DataFrame, scales: dict[str, float], n_nodes: int) -> DataFrame:
    """Split each internal node along its widest axis at the exact weighted median.

    A node with an odd number of leaves is split in proportion to its children's leaf counts.
    """
    widths = F.array(
        *[_half_range(axis) / (scale or 1.0) for axis, scale in scales.items()]
    )
    widest_axis = F.array_position(widths, F.array_max(widths)).cast("int")
    nodes = points.groupBy("shard").agg(
        F.sum("weight").alias("total"), widest_axis.alias("axis")
    )
    projected = broadcast_or_salted_join(
        points, nodes, n_nodes, "shard", "point"
    ).withColumn("along", F.element_at(F.array(*scales), F.col("axis")))
    cumulative = with_preceding_sum(
        projected, ["shard"], ["along", "point"], F.col("weight"), "before"
    )
    n_leaves = F.col("n_leaves")
    n_left = F.shiftright("n_leaves", 1)
    is_left = F.col("before") + F.col("weight") / 2 < F.col("total") * (
        n_left / n_leaves
    )
    return cumulative.withColumns(
        {
            "shard": F.col("shard") + F.when(is_left, 0).otherwise(n_left),
            "n_leaves": F.when(is_left, n_left).otherwise(n_leaves - n_left),
        }
    ).select(*points.columns)


def _assign_points_to_shards(
    points: DataFrame, scales: dict[str, float], n_shards: int
) -> DataFrame:
    """Build the k-d tree and return the ``(point, shard)`` assignment of each weighted point."""
    points = points.withColumns({"shard": F.lit(0), "n_leaves": F.lit(n_shards)})
    checkpointer = IterationCheckpointer()
    for depth in range((n_shards - 1).bit_length()):
        points = _split(checkpointer.advance(points), scales, 2**depth)
    return materialize(points.select("point", "shard"))


def _assign_documents_to_points(
    entries: DataFrame, max_group_bytes: float, total_bytes: int
) -> DataFrame:
    """Add each document's ``point``: its text hash, or its row key hash in an oversized group."""
    grouped = entries.withColumn("group", F.col("key.text_hash"))
    oversized = (
        grouped.groupBy("group")
        .agg((F.sum("weight") > max_group_bytes).alias("heavy"))
        .filter("heavy")
    )
    flagged = broadcast_or_salted_join(
        grouped,
        oversized,
        math.ceil(total_bytes / max_group_bytes),
        "group",
        "key",
        "left",
    )
    point = F.when(F.col("heavy"), F.xxhash64("key")).otherwise(F.col("group"))
    return flagged.select(*entries.columns, point.alias("point"))


def with_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int = TARGET_BYTES,
    n_shards: int | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a contiguous zero-based index within the shard.

    Nodes are split until each leaf holds about ``target_bytes``, as measured by ``document_size``.
    If ``n_shards`` is given, the target is the corpus size divided by ``n_shards`` instead. Each
    dimension's width is normalized by its range over the whole corpus. Ties are broken by a hash,
    so skewed values can still be split. Duplicate texts share a shard unless their total size
    exceeds both the largest document and ``MAX_GROUP_FRACTION`` of a shard.

    Null and non-finite numbers sort first. Null text is sized as empty text. Documents are never
    split, so some shards may be empty. Duplicate rows are treated as duplicate texts. Existing
    ``shard`` and ``slot`` columns are replaced. The texts are shuffled once.
    """
    if not dimensions or target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError("sharding needs a dimension and a positive target")
    dim_cols = [F.col(dim) if isinstance(dim, str) else dim for dim in dimensions]
    dim_types = [field.dataType for field in docs.select(*dim_cols).schema]
    axes = {
        f"axis_{i}": _coordinate(*col_and_type)
        for i, col_and_type in enumerate(zip(dim_cols, dim_types))
    }
    point_aggs = [
        F.sum("weight").alias("weight"),
        *[F.min(axis).alias(axis) for axis in axes],
    ]
    key_col = unused_column_name(docs, "key")
    keyed_docs = with_row_key(docs, key_col)
    entries = keyed_docs.select(key_col, document_size(), *axes.values())
    entries = materialize(entries.toDF("key", "weight", *axes))
    n_entries, total_bytes, max_doc_bytes, *half_ranges = entries.agg(
        F.count("*"), F.sum("weight"), F.max("weight"), *map(_half_range, axes)
    ).first()
    keyed_docs = keyed_docs.drop("shard", "slot")
    if not n_entries:
        return keyed_docs.drop(key_col).withColumns(
            {"shard": F.lit(0), "slot": F.lit(0).cast("long")}
        )

    n_shards = n_shards or math.ceil(total_bytes / target_bytes)
    doc_points = materialize(
        _assign_documents_to_points(
            entries,
            max(max_doc_bytes, MAX_GROUP_FRACTION * total_bytes / n_shards),
            total_bytes,
        )
    )
    point_shards = _assign_points_to_shards(
        doc_points.groupBy("point").agg(*point_aggs),
        dict(zip(axes, half_ranges)),
        n_shards,
    )
    doc_shards = broadcast_or_salted_join(
        doc_points, point_shards, n_entries, "point", "key"
    )
    slots = with_row_number(
        doc_shards.select("shard", "key"), ["shard"], ["key"], "position"
    ).select(
        F.col("key").alias(key_col), "shard", (F.col("position") - 1).alias("slot")
    )
    return keyed_docs.join(slots, key_col).drop(key_col)


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the result of ``with_shards`` as one Parquet file per shard, sorted by slot."""
    sorted_docs = sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)
