"""Dashboard data: four headline counts and a sampled graph preview."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaargraph.functions.vertex_types import (
    DEFAULT_COLOR,
    PALETTE,
    primary_type,
    type_color,
    type_rank,
)
from bazaargraph.operators.graph import collapse_edges, endpoint_ids
from bazaargraph.operators.joins import lookup_join
from bazaargraph.operators.sampling import SAMPLE_SEED, SAMPLE_SIZE, sample_rows
from bazaargraph.schema import EDGE_FIELDS, Graph
from bazaargraph.sources.scratch import materialize, new_scratch_path

# Headline count columns. The first three follow the order of the vertex types.
ENTITY_COUNTS = ("n_users", "n_products", "n_sellers")
HEADLINE_COUNTS = (*ENTITY_COUNTS, "n_interactions")


class GraphPreview(NamedTuple):
    """DataFrames used to render the dashboard's graph preview."""

    vertices: DataFrame
    drawn_edges: DataFrame
    arrows: DataFrame


def _type_ranks(vertices: DataFrame) -> DataFrame:
    return (
        vertices.groupBy("id")
        .agg(F.min(type_rank(F.col("type"))).alias("rank"))
        .drop("id")
    )


def _entity_count_columns() -> list[Column]:
    return [
        F.count_if(F.col("rank") == rank).alias(name)
        for rank, name in enumerate(ENTITY_COUNTS)
    ]


def entity_counts(vertices: DataFrame) -> DataFrame:
    """Return one row of user, product and seller counts, counting each id under its primary type."""
    return _type_ranks(vertices).agg(*_entity_count_columns())


def interaction_count(edges: DataFrame) -> DataFrame:
    """Return one row with the edge count. Offers are included, so it is twice the event count."""
    return edges.agg(F.count("*").alias("n_interactions"))


def headline_counts(graph: Graph) -> DataFrame:
    """Return one row with the four counts and ``ready``, which is true if both tables have rows."""
    combined = _type_ranks(graph.vertices).union(
        graph.edges.select(F.lit(None).cast("int"))
    )
    n_edges = F.count_if(F.isnull("rank"))
    ready = (F.count("rank") > 0) & (n_edges > 0)
    return combined.agg(
        ready.alias("ready"), *_entity_count_columns(), n_edges.alias("n_interactions")
    )


def headline_tiles(graph: Graph) -> DataFrame:
    """Return ``headline_counts`` for display, with null counts until both tables have rows."""
    display_cols = [
        F.when(F.col("ready"), F.col(name)).alias(name) for name in HEADLINE_COUNTS
    ]
    return headline_counts(graph).select("ready", *display_cols)


def is_ready(graph: Graph) -> bool:
    """Return whether both tables have rows. Reading stops at the first row of each."""
    return not (graph.vertices.isEmpty() or graph.edges.isEmpty())


def with_color(
    vertices: DataFrame,
    palette: Mapping[str, str] = PALETTE,
    default: str = DEFAULT_COLOR,
) -> DataFrame:
    """Add a ``color`` column based on the vertex type."""
    return vertices.withColumn("color", type_color(F.col("type"), palette, default))


def build_graph_preview(
    graph: Graph,
    n: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    folder: str | None = None,
) -> GraphPreview:
    """Sample ``n`` edges and collapse them into a simple graph with endpoint types and colours.

    The preview is empty until both tables have rows. An endpoint without a vertex row is rendered,
    but has no type and is omitted from ``vertices``. Each table is written once, under ``folder``.
    """
    spark = graph.edges.sparkSession
    folder = folder or new_scratch_path(spark, "picture")
    edges = graph.edges.select(*EDGE_FIELDS).filter(F.lit(is_ready(graph)))
    # Safe to collect and broadcast: the sample has at most n edges and 2n endpoints.
    sampled = spark.createDataFrame(sample_rows(edges, n, seed).toArrow()).coalesce(1)
    typed_vertices = (
        lookup_join(
            graph.vertices, F.broadcast(endpoint_ids(sampled)), "id", "left_semi"
        )
        .groupBy("id")
        .agg(primary_type(F.col("type")).alias("type"))
    )
    vertices = materialize(with_color(typed_vertices), f"{folder}/vertices")
    collapsed = collapse_edges(sampled, "draw_order").withColumnRenamed(
        "n_edges", "n_drawn"
    )
    for endpoint in ("src", "dst"):
        collapsed = lookup_join(
            collapsed,
            vertices.drop("color").toDF(endpoint, f"{endpoint}_type"),
            endpoint,
            "left",
        )
    colors = {
        f"{endpoint}_color": type_color(F.col(f"{endpoint}_type"))
        for endpoint in ("src", "dst")
    }
    collapsed = materialize(collapsed.withColumns(colors), f"{folder}/arrows")
    return GraphPreview(
        vertices,
        materialize(sampled.drop("draw_order"), f"{folder}/drawn_edges"),
        collapsed,
    )
