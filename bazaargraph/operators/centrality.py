"""Vertex centrality measures: PageRank, personalized PageRank and HITS."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaargraph.functions.values import all_not_null
from bazaargraph.operators.adjacency import (
    STEPS_PER_JOB,
    Adjacency,
    interaction_links,
    iterate,
    neighbour_links,
)
from bazaargraph.schema import OFFER
from bazaargraph.sources.scratch import materialize

DAMPING = 0.85


def _random_walk(
    graph: Adjacency, restart: Column, iterations: int, damping: float
) -> DataFrame:
    """Compute the vertex probabilities of a random walk with restart.

    The walk starts from the ``restart`` distribution and resets to it with probability 1 - damping.
    """
    contribution = (F.col("score") / F.col("n_neighbours")).alias("share")
    score = (1 - damping) * restart + damping * F.sum("share")
    agg_exprs = F.count("*").alias("n_neighbours"), score.alias("score")

    def step(scores: DataFrame) -> DataFrame:
        return (
            graph.send(scores.select("id", contribution)).groupBy("id").agg(*agg_exprs)
        )

    initial_scores = graph.vertices.withColumn("score", restart)
    return iterate(initial_scores, step, iterations).select("id", "score")


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank on the undirected graph, as products are rank sinks in the directed one."""
    with Adjacency(neighbour_links(edges)) as graph:
        return _random_walk(
            graph, F.lit(1 / max(graph.n_vertices, 1)), iterations, damping
        )


def largest_seller(edges: DataFrame) -> str | None:
    """Return the connected vertex offering the most distinct products, breaking ties by lowest id."""
    non_loop_endpoints = F.explode(
        F.when(F.col("src") != F.col("dst"), F.array("src", "dst"))
    )
    connected = edges.select(non_loop_endpoints.alias("src")).distinct()
    product_counts = (
        edges.filter((F.col("relationship") == OFFER) & all_not_null("src", "dst"))
        .groupBy("src")
        .agg(F.count_distinct("dst").alias("n_products"))
    )
    top_seller = (
        product_counts.join(connected, "src")
        .orderBy(F.desc("n_products"), "src")
        .first()
    )
    return top_seller.src if top_seller else None


def personalized_pagerank(
    edges: DataFrame, source: str | None, iterations: int = 10, damping: float = DAMPING
) -> DataFrame:
    """Return ``(id, source, score)`` for vertices reached by a random walk restarting at ``source``."""
    source_id = F.lit(source).cast("string")
    restart = F.when(F.col("id") == source_id, 1.0).otherwise(0.0)
    with Adjacency(neighbour_links(edges)) as graph:
        scores = _random_walk(graph, restart, iterations, damping)
    return scores.filter(F.col("score") > 0).select(
        "id", source_id.alias("source"), "score"
    )


def _sum_neighbour_scores(graph: Adjacency, scores: DataFrame) -> DataFrame:
    return graph.send(scores).groupBy("id").agg(F.sum("score").alias("score"))


def _normalize_scores(scores: DataFrame) -> DataFrame:
    materialized = materialize(scores)
    total = materialized.agg(F.sum("score")).first()[0]
    return materialized.withColumn("score", F.col("score") / (total or 1.0))


def hubs_and_authorities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Run HITS on user actions and return ``(id, role, score)``; each role's scores sum to 1.

    Normalization commutes with the sums, so it only runs every few iterations to prevent overflow.
    """
    if iterations < 1:
        raise ValueError("authorities get their first score in the first iteration")
    to_products, to_users = interaction_links(edges)
    with Adjacency(to_products) as forward, Adjacency(to_users) as backward:
        hubs = forward.vertices.select("id", F.lit(1.0).alias("score"))
        for iteration in range(1, iterations + 1):
            authorities = _sum_neighbour_scores(forward, hubs)
            if iteration % STEPS_PER_JOB == 0 or iteration == iterations:
                authorities = _normalize_scores(authorities)
            hubs = _sum_neighbour_scores(backward, authorities)
        hubs = _normalize_scores(hubs).select("id", F.lit("hub").alias("role"), "score")
    return hubs.union(authorities.select("id", F.lit("authority"), "score"))
