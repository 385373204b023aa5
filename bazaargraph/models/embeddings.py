"""Low-dimensional vertex embeddings in which nearby vertices have high cosine similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaargraph.operators.adjacency import Adjacency, iterate, neighbour_links


def vertex_embeddings(
    edges: DataFrame, dimensions: int = 32, iterations: int = 3, seed: int = 42
) -> DataFrame:
    """Return ``(id, n_neighbours, embedding)`` with an L2-normalized embedding for each vertex.

    Each vertex starts with a random vector that is repeatedly averaged with its neighbours'. This
    is a random projection of the graph's short walks (Chen et al., 2019). Each vertex is weighted
    by the inverse square root of its degree so that hubs do not dominate the embeddings.
    """
    # One column per dimension keeps the sums in codegen, which array functions would bypass.
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    random_init = [
        f"xxhash64({seed}, '{x}', id) / pow(2, 63) * n_links AS {x}" for x in dim_cols
    ]
    damped_means = [f"{x} / (n_links * sqrt(n_links)) AS {x}" for x in dim_cols]
    sums = [F.count("*").alias("n_links"), *[F.sum(x).alias(x) for x in dim_cols]]

    def aggregate_neighbours(state: DataFrame) -> DataFrame:
        return (
            graph.send(state.selectExpr("id", *damped_means)).groupBy("id").agg(*sums)
        )

    with Adjacency(neighbour_links(edges), self_links=True) as graph:
        vertices = graph.vertices.selectExpr("id", "n_neighbours + 1 AS n_links")
        vectors = iterate(
            vertices.selectExpr("*", *random_init), aggregate_neighbours, iterations
        )
    l2_norm = F.sqrt(F.expr(" + ".join(f"{x} * {x}" for x in dim_cols)))
    return vectors.withColumn("length", l2_norm).select(
        "id",
        (F.col("n_links") - 1).alias("n_neighbours"),
        F.array(*[F.expr(f"float({x} / length)") for x in dim_cols]).alias("embedding"),
    )
