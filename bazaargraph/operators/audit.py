"""Integrity checks and repairs for partially written or duplicate batches in the graph history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaargraph.functions.values import explode_rows, row_hash
from bazaargraph.operators.joins import lookup_join
from bazaargraph.schema import EDGE_FIELDS, OFFER, Graph
from bazaargraph.sources.scratch import materialize


def batch_integrity(history: Graph) -> DataFrame:
    """Count integrity violations per batch and mark batches with none as ``sound``.

    A batch passes if it has no duplicate vertices, its vertex ids match its edge endpoint ids,
    and half of its edges are offers.
    """
    zero = F.lit(0).cast("long")
    is_offer = F.col("relationship").eqNullSafe(OFFER).cast("long")
    vertex_counts = history.vertices.groupBy("batch_id", "id", "type").agg(
        F.count("*").alias("rows")
    )
    endpoints = history.edges.select(
        "batch_id",
        explode_rows(
            {"id": "src", "edges": zero + 1, "offers": is_offer},
            {"id": "dst", "edges": zero, "offers": zero},
        ),
    )
    # A sum is null when the id is missing from the corresponding table.
    id_counts = (
        vertex_counts.unionByName(endpoints, allowMissingColumns=True)
        .groupBy("batch_id", "id")
        .agg(
            F.sum("rows").alias("n_vertices"),
            F.sum("edges").alias("n_edges"),
            F.sum("offers").alias("n_offers"),
            F.sum(F.col("rows") - 1).alias("n_repeated"),
        )
    )
    batches = id_counts.groupBy("batch_id").agg(
        *[F.coalesce(F.sum(name), zero).alias(name) for name in id_counts.columns[2:]],
        F.count_if(F.isnull("n_vertices")).alias("n_dangling"),
        F.count_if(F.isnull("n_edges")).alias("n_isolated"),
    )
    is_consistent = F.col("n_repeated") + F.col("n_dangling") + F.col("n_isolated") == 0
    return batches.withColumn(
        "sound", is_consistent & (F.col("n_edges") == 2 * F.col("n_offers"))
    )


def _batch_fingerprints(edges: DataFrame) -> DataFrame:
    """Compute an order-independent fingerprint for each batch by summing its row hashes."""
    return edges.groupBy("batch_id").agg(
        F.count("*").alias("n_edges"),
        F.sum(row_hash(EDGE_FIELDS, seed=0).cast("decimal(28,0)")).alias("fingerprint"),
    )


def _find_mismatched_batches(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Return candidate batches whose per-edge counts differ from their same-sized original's."""
    originals = candidates.select(
        F.col("original_batch_id").alias("batch_id")
    ).distinct()
    expected = (
        lookup_join(edges, originals, "batch_id")
        .groupBy(F.col("batch_id").alias("original_batch_id"), *EDGE_FIELDS)
        .count()
    )
    actual = (
        lookup_join(edges, candidates, "batch_id")
        .groupBy("batch_id", "original_batch_id", *EDGE_FIELDS)
        .count()
    )
    return (
        lookup_join(actual, expected, expected.columns, "left_anti")
        .select("batch_id")
        .distinct()
    )


def find_replays(edges: DataFrame) -> DataFrame:
    """Return ``(batch_id, original_batch_id, n_edges)`` for exact duplicates of earlier batches.

    Each batch is matched to its likely original by fingerprint, then verified edge by edge.
    False matches caused by hash collisions are matched again among themselves.
    """
    join_keys = ["n_edges", "fingerprint"]
    unresolved = _batch_fingerprints(edges)
    replays = None
    while True:
        originals = unresolved.groupBy(*join_keys).agg(
            F.min("batch_id").alias("original_batch_id")
        )
        paired = lookup_join(unresolved, originals, join_keys)
        candidates = materialize(
            paired.filter(F.col("batch_id") != F.col("original_batch_id"))
        )
        mismatched = materialize(_find_mismatched_batches(candidates, edges))
        confirmed = candidates.join(mismatched, "batch_id", "left_anti")
        replays = confirmed if replays is None else replays.union(confirmed)
        if mismatched.isEmpty():
            return replays.select("batch_id", "original_batch_id", "n_edges")
        unresolved = candidates.join(mismatched, "batch_id").drop("original_batch_id")


def drop_batches(df: DataFrame, batches: DataFrame) -> DataFrame:
    """Filter out the rows of a history table that belong to the given batches."""
    return lookup_join(df, batches.select("batch_id"), "batch_id", "left_anti")
