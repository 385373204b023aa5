"""Graph structure algorithms: connected components, k-core, communities and hop distances."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaargraph.functions.values import explode_rows, all_not_null
from bazaargraph.operators.adjacency import (
    STEPS_PER_JOB,
    Adjacency,
    symmetrize_pairs,
    interaction_links,
    iterate,
    neighbour_links,
    chain_steps,
    undirected_pairs,
)
from bazaargraph.operators.joins import lookup_join
from bazaargraph.operators.ranking import max_by_weight
from bazaargraph.schema import PRODUCT, USER, Graph
from bazaargraph.sources.scratch import IterationCheckpointer, materialize


def _find_local_roots(pairs: DataFrame, seed: int) -> DataFrame:
    """Return ``(id, root)`` by following the min-hash neighbour twice and keeping the lower one.

    The second hop can return to the vertex itself, so a root never hashes higher than its vertex.
    It also gives all leaves of a hub the same root.
    """

    def hash_rank(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), col_name).alias("rank"), F.col(col_name).alias("id")
        )

    min_neighbours = (
        symmetrize_pairs(pairs)
        .groupBy("id")
        .agg(F.min(hash_rank("neighbour"))["id"].alias("first"))
    )
    paths = lookup_join(min_neighbours, min_neighbours.toDF("first", "second"), "first")
    return paths.select(
        "id", F.least(hash_rank("first"), hash_rank("second"))["id"].alias("root")
    )


def _contract_graph(pairs: DataFrame) -> list[DataFrame]:
    """Contract the graph until no edges remain and return each pass's ``(id, root)`` mapping."""
    root_mappings = []
    checkpointer = IterationCheckpointer()
    while not (pairs := checkpointer.advance(pairs)).isEmpty():
        roots = materialize(_find_local_roots(pairs, seed=len(root_mappings)))
        root_mappings.append(roots)
        relabelled = (
            lookup_join(pairs, roots.toDF("id", "src"), "id")
            .select("src", "neighbour")
            .distinct()
        )
        pairs = undirected_pairs(
            lookup_join(relabelled, roots.toDF("neighbour", "dst"), "neighbour")
        )
    return root_mappings


def _compose_root_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two ``(id, root)`` mappings. Roots missing from ``later`` are left unchanged."""
    joined = lookup_join(earlier, later.toDF("root", "final"), "root", "left")
    return joined.select("id", F.coalesce("final", "root").alias("root"))


def find_component_roots(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(id, root)`` for distinct ids; ids connected by ``(src, dst)`` edges share a root.

    Uses randomized contraction (Bögeholz et al., 2020): each vertex is relabelled with the id of a
    nearby vertex with a low hash. The graph shrinks geometrically, so the number of passes is
    logarithmic in its size, regardless of its diameter.
    """
    root_mappings = [
        ids.withColumn("root", F.col("id")),
        *_contract_graph(undirected_pairs(edges)),
    ]
    return materialize(reduce(_compose_root_mappings, reversed(root_mappings)))


def connected_components(graph: Graph) -> DataFrame:
    """Label each non-null id with its ``component`` (minimum member id) and ``component_size``."""
    endpoints = graph.edges.select(F.explode(F.array("src", "dst")))
    ids = (
        graph.vertices.select("id")
        .union(endpoints)
        .filter(all_not_null("id"))
        .distinct()
    )
    members = find_component_roots(ids, graph.edges)
    components = members.groupBy("root").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(members, components, "root").drop("root")


def find_k_core(edges: DataFrame, k: int = 3) -> DataFrame:
    """Return the largest set of vertices that each have at least ``k`` neighbours in the set.

    A vertex whose degree drops below ``k`` notifies its neighbours once and is removed. This
    repeats until convergence.
    """
    degree = F.col("core_degree")
    has_min_degree = degree >= k
    is_self_link = F.col("id") == F.col("sender")
    # A retained vertex sends its degree to itself; a removed vertex sends -1 to its neighbours.
    message = F.when(has_min_degree & is_self_link, degree).when(
        ~has_min_degree & ~is_self_link, -1
    )

    def prune_vertices(state: DataFrame) -> DataFrame:
        received = graph.send(state).filter(message.isNotNull()).groupBy("id")
        return received.agg(F.sum(message).alias("core_degree")).filter(degree > 0)

    checkpointer = IterationCheckpointer()
    with Adjacency(neighbour_links(edges), self_links=True) as graph:
        state = graph.vertices.toDF("id", "core_degree")
        while not state.filter(~has_min_degree).isEmpty():
            state = checkpointer.advance(
                chain_steps(state, prune_vertices, STEPS_PER_JOB)
            )
    return state.join(graph.vertices, "id")


def hop_distances(edges: DataFrame, n_landmarks: int = 3) -> DataFrame:
    """Return ``(landmark, id, hops)`` from the highest-degree vertices to all reachable vertices.

    A single breadth-first search covers all landmarks: each vertex tracks, per landmark, the steps
    since it was reached. Links are undirected, so a BFS level can only lead back to itself or the
    previous level, and older levels are dropped from the iteration state.
    """
    graph = Adjacency(neighbour_links(edges), self_links=True)
    top_vertices = graph.vertices.orderBy(F.desc("n_neighbours"), "id").take(
        n_landmarks
    )
    landmarks = {f"age_{i}": vertex.id for i, vertex in enumerate(top_vertices)}
    sources = graph.vertices.filter(F.col("id").isin(*landmarks.values()))
    distances = sources.select(
        F.col("id").alias("landmark"), "id", F.lit(0).alias("hops")
    )
    is_self_link = F.col("id") == F.col("sender")
    age_aggs = [
        F.max(
            F.when(is_self_link, F.col(age_col) + 1).when(F.col(age_col) == 0, 0)
        ).alias(age_col)
        for age_col in landmarks
    ]

    def reached_within(n_steps: int) -> Column:
        return reduce(
            or_, [F.col(age_col) < n_steps for age_col in landmarks], F.lit(False)
        )

    def expand_frontier(state: DataFrame) -> DataFrame:
        return (
            graph.send(state)
            .filter(is_self_link | reached_within(1))
            .groupBy("id")
            .agg(*age_aggs)
        )

    initial_ages = [
        F.when(F.col("id") == landmark_id, 0).alias(age_col)
        for age_col, landmark_id in landmarks.items()
    ]
    state, steps = sources.select("id", *initial_ages), 0
    with graph:
        while not state.filter(reached_within(1)).isEmpty():
            state = materialize(
                chain_steps(
                    state.filter(reached_within(2)), expand_frontier, STEPS_PER_JOB
                )
            )
            steps += STEPS_PER_JOB
            rows = [
                {"landmark": F.lit(landmark_id), "age": age_col}
                for age_col, landmark_id in landmarks.items()
            ]
            newly_reached = state.select("id", explode_rows(*rows)).filter(
                F.col("age") < STEPS_PER_JOB
            )
            distances = distances.union(
                newly_reached.select("landmark", "id", steps - F.col("age"))
            )
    return distances


def _update_labels(graph: Adjacency, labels: DataFrame) -> DataFrame:
    votes = (
        graph.send(labels)
        .groupBy("id", "community")
        .agg(F.sum("weight").alias("votes"))
    )
    return votes.groupBy("id").agg(
        max_by_weight("community", "votes").alias("community")
    )


def propagate_labels(
    to_products: DataFrame, to_users: DataFrame, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(id, community)`` for users and for products from ``(id, neighbour, weight)`` links.

    Labels are initialized to product ids. Updates alternate between users and products to prevent
    label oscillation.
    """
    if iterations < 1:
        raise ValueError("users get their first label in the first iteration")
    with Adjacency(to_products) as forward, Adjacency(to_users) as backward:
        initial_labels = backward.vertices.select("id", F.col("id").alias("community"))
        users = iterate(
            _update_labels(backward, initial_labels),
            lambda labels: _update_labels(backward, _update_labels(forward, labels)),
            iterations - 1,
        )
        products = materialize(_update_labels(forward, users))
    return users, products


def taste_communities(edges: DataFrame, iterations: int = 5) -> DataFrame:
    """Detect user-product communities by label propagation, weighted by interaction count."""
    users, products = propagate_labels(*interaction_links(edges), iterations)
    members = users.select("id", F.lit(USER).alias("side"), "community").union(
        products.select("id", F.lit(PRODUCT), "community")
    )
    sizes = members.groupBy("community").agg(F.count("*").alias("community_size"))
    return lookup_join(members, sizes, "community")
