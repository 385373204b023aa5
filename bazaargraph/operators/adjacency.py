"""Adjacency structures for iterative message-passing graph algorithms."""

from collections.abc import Callable
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaargraph.functions.values import explode_rows, all_not_null
from bazaargraph.schema import USER_ACTIONS
from bazaargraph.session import (
    SHARED_STAGE_CODE,
    SHUFFLE_WIDTH,
    holding,
    get_shuffle_partitions,
)
from bazaargraph.sources.scratch import IterationCheckpointer, cached, materialize

# A vertex with fewer links than this is never worth salting.
MIN_HUB_LINKS = 20_000

# Number of iterations that run as one Spark job between checkpoints.
STEPS_PER_JOB = 5


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Return distinct ``(id, neighbour)`` pairs with the smaller id first, excluding self-loops."""
    endpoints = F.least("src", "dst").alias("id"), F.greatest("src", "dst").alias(
        "neighbour"
    )
    return edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each ``(id, neighbour)`` pair in both directions."""
    forward = {"id": "id", "neighbour": "neighbour"}
    reverse = {"id": "neighbour", "neighbour": "id"}
    return pairs.select(explode_rows(forward, reverse))


def neighbour_links(edges: DataFrame) -> DataFrame:
    """Return the simple undirected graph as ``(id, neighbour)`` rows in both directions."""
    return symmetrize_pairs(materialize(undirected_pairs(edges)))


def interaction_links(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return user-to-product and reverse ``(id, neighbour, weight)`` links, weighted by action count."""
    actions = edges.filter(
        all_not_null("src", "dst") & F.col("relationship").isin(*USER_ACTIONS)
    )
    counts = materialize(actions.groupBy("src", "dst").count())
    return counts.toDF("id", "neighbour", "weight"), counts.toDF(
        "neighbour", "id", "weight"
    )


class Adjacency:
    """``(id, neighbour, ...)`` links, shuffled and sorted once and cached inside a ``with`` block.

    After that, only vertex state is shuffled, and state produced by ``groupBy("id")`` is already
    co-partitioned. To handle skew, a hub (a vertex with more than one partition's share of the
    links) has its links salted across all partitions and its state replicated to each.

    ``vertices`` holds ``(id, n_neighbours)``. With ``self_links``, each vertex also gets a
    self-loop, which lets it retain its own state between iterations.
    """

    def __init__(self, links: DataFrame, self_links: bool = False) -> None:
        self._spark = links.sparkSession
        self._width = get_shuffle_partitions(self._spark)
        self.vertices = materialize(
            links.groupBy("id").agg(F.count("*").alias("n_neighbours"))
        )
        self.n_vertices, n_links = self.vertices.agg(
            F.count("*"), F.sum("n_neighbours")
        ).first()
        # Safe to collect: with N partitions, fewer than N vertices can have over 1/N of the links.
        hub_threshold = max((n_links or 0) // self._width, MIN_HUB_LINKS)
        hub_ids = [
            hub.id
            for hub in self.vertices.filter(
                F.col("n_neighbours") > hub_threshold
            ).collect()
        ]

        if self_links:
            links = links.union(self.vertices.select("id", "id"))
        links = links.withColumnRenamed("id", "sender").withColumnRenamed(
            "neighbour", "id"
        )
        self._keys = ["sender"]
        if hub_ids:
            self._keys.append("salt")
            n_salts = F.when(F.col("sender").isin(hub_ids), self._width).otherwise(1)
            self._every_salt = F.explode(F.sequence(F.lit(0), n_salts - 1))
            links = links.withColumn("salt", F.pmod(F.hash("id"), n_salts))
        self._links = links.repartition(self._width, *self._keys).sortWithinPartitions(
            *self._keys
        )

    def __enter__(self) -> Self:
        settings = SHARED_STAGE_CODE | {SHUFFLE_WIDTH: str(self._width)}
        with ExitStack() as stack:
            stack.enter_context(holding(self._spark, settings))
            # Populate the cache now; otherwise downstream plans cannot see its partitioning.
            stack.enter_context(cached(self._links)).count()
            self._held = stack.pop_all()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._held.close()

    def send(self, state: DataFrame) -> DataFrame:
        """Send each ``state`` row to the neighbours of its ``id``.

        In the result, ``id`` is the destination vertex and ``sender`` is the source vertex.
        """
        state = state.withColumnRenamed("id", "sender")
        if "salt" in self._keys:
            state = state.withColumn("salt", self._every_salt)
        return self._links.join(state.hint("merge"), self._keys)


def chain_steps(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], n_steps: int
) -> DataFrame:
    """Apply ``step`` ``n_steps`` times in a single query plan."""
    for _ in range(n_steps):
        state = step(state)
    return state


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], n_steps: int
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing the state periodically to truncate its lineage."""
    checkpointer = IterationCheckpointer()
    for remaining in range(n_steps, 0, -STEPS_PER_JOB):
        state = checkpointer.advance(
            chain_steps(state, step, min(remaining, STEPS_PER_JOB))
        )
    return state
