"""Build the marketplace graph and compute its degree metrics.

Each event references three vertices and produces two edges into its product: the user's
interaction and the seller's offer. Duplicate edges are kept, and null is treated as a regular id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaargraph.functions.values import explode_rows, alias_columns, all_not_null
from bazaargraph.functions.vertex_types import primary_type
from bazaargraph.operators.joins import lookup_join
from bazaargraph.operators.ranking import PREVIEW_ROWS, get_top_k_per_group
from bazaargraph.schema import ID_FIELDS, OFFER, PRODUCT, VERTEX_TYPES, Graph


def _interaction_edge_columns() -> dict[str, Column]:
    return {
        "src": F.col("user_id"),
        "dst": F.col("product_id"),
        "relationship": F.col("action_type"),
    }


def _offer_edge_columns() -> dict[str, Column]:
    return {
        "src": F.col("seller_id"),
        "dst": F.col("product_id"),
        "relationship": F.lit(OFFER),
    }


def interaction_edges(events: DataFrame) -> DataFrame:
    """Return one user-to-product edge per event, labelled with the action type."""
    return events.select(*alias_columns(_interaction_edge_columns()))


def offer_edges(events: DataFrame) -> DataFrame:
    """Return one seller-to-product edge per event."""
    return events.select(*alias_columns(_offer_edge_columns()))


def event_edges(events: DataFrame) -> DataFrame:
    """Return the interaction and offer edges of every event in a single scan."""
    return events.select(
        explode_rows(_interaction_edge_columns(), _offer_edge_columns())
    )


def explode_entities(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each event into three ``(id, type)`` rows, retaining ``extra_cols``."""
    entities = [{"id": field, "type": F.lit(role)} for role, field in ID_FIELDS.items()]
    return events.select(explode_rows(*entities), *extra_cols)


def entity_vertices(events: DataFrame, vertex_type: str) -> DataFrame:
    """Return the distinct vertices of ``vertex_type`` referenced by the events."""
    ids = events.select(F.col(ID_FIELDS[vertex_type]).alias("id")).distinct()
    return ids.withColumn("type", F.lit(vertex_type))


def event_vertices(events: DataFrame) -> DataFrame:
    """Return the distinct vertices of all types. An id with two types produces two rows."""
    return explode_entities(events).distinct()


def build_graph(events: DataFrame) -> Graph:
    """Build the vertex and edge tables from events."""
    return Graph(event_vertices(events), event_edges(events))


def vertices_of_type(vertices: DataFrame, vertex_type: str) -> DataFrame:
    """Filter vertices by type."""
    return vertices.filter(F.col("type") == vertex_type)


def unique_vertices(vertices: DataFrame) -> DataFrame:
    """Deduplicate by id, returning the primary ``type`` and the distinct type count ``n_types``."""
    return (
        vertices.select("id", "type")
        .distinct()
        .groupBy("id")
        .agg(
            primary_type(F.col("type")).alias("type"), F.count("type").alias("n_types")
        )
    )


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Return the distinct ids that appear as ``src`` or ``dst``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def incident_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct vertices that are an endpoint of at least one edge."""
    return lookup_join(
        vertices.select("id", "type").distinct(), endpoint_ids(edges), "id", "left_semi"
    )


def resolve_endpoints(graph: Graph) -> DataFrame:
    """Return ``(id, known, type)`` for each distinct edge endpoint.

    For an endpoint with no vertex row, ``known`` is false and ``type`` is null.
    """
    known_vertices = unique_vertices(graph.vertices)
    resolved = lookup_join(endpoint_ids(graph.edges), known_vertices, "id", "left")
    return resolved.select("id", F.col("n_types").isNotNull().alias("known"), "type")


def collapse_edges(edges: DataFrame, order: str) -> DataFrame:
    """Merge parallel edges into one row with their count and the last label by ``order``.

    Ties are broken by taking the greatest label.
    """
    last_label = F.max(F.struct(order, "relationship"))["relationship"]
    return edges.groupBy("src", "dst").agg(
        last_label.alias("label"), F.count("*").alias("n_edges")
    )


def in_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count edges per ``dst``. Offer edges are included, so a product has two per event."""
    return edges.groupBy(*by, "dst").agg(F.count("*").alias("in_degree"))


def out_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count edges per ``src``, covering both users and sellers."""
    return edges.groupBy(*by, "src").agg(F.count("*").alias("out_degree"))


def degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute in-degree, out-degree and total degree per endpoint in one scan and one shuffle."""
    endpoints = explode_rows(
        {"id": "src", "inward": F.lit(False)}, {"id": "dst", "inward": F.lit(True)}
    )
    return (
        edges.select(*by, endpoints)
        .groupBy(*by, "id")
        .agg(
            F.count_if("inward").alias("in_degree"),
            F.count_if(~F.col("inward")).alias("out_degree"),
            F.count("*").alias("degree"),
        )
    )


def event_degrees(events: DataFrame) -> DataFrame:
    """Compute ``degrees`` directly from each event's three ids, without building the edges."""
    is_product = F.col("type") == PRODUCT
    in_degree = 2 * F.count_if(is_product)
    out_degree = F.count_if(~is_product)
    totals = {
        "in_degree": in_degree,
        "out_degree": out_degree,
        "degree": in_degree + out_degree,
    }
    return explode_entities(events).groupBy("id").agg(*alias_columns(totals))


def most_connected(edges: DataFrame, k: int = PREVIEW_ROWS) -> DataFrame:
    """Return the top ``k`` non-null ids for each of in-degree, out-degree and total degree."""
    measures = (
        degrees(edges)
        .unpivot("id", ["in_degree", "out_degree", "degree"], "measure", "n_edges")
        .filter(all_not_null("id") & (F.col("n_edges") > 0))
    )
    top_vertices = get_top_k_per_group(
        measures, ["measure"], [F.desc("n_edges"), "id"], k
    )
    return top_vertices.select("measure", "rank", "id", "n_edges")


def degree_distribution(graph: Graph) -> DataFrame:
    """Compute the degree histogram per vertex type, with the share at or above each degree."""
    valid_vertices = graph.vertices.filter(
        all_not_null("id") & F.col("type").isin(*VERTEX_TYPES)
    )
    histogram = (
        unique_vertices(valid_vertices)
        .join(degrees(graph.edges), "id", "left")
        .groupBy("type", F.coalesce("degree", F.lit(0)).alias("degree"))
        .agg(F.count("*").alias("n_vertices"))
    )
    # A graph of E edges has at most 2 * sqrt(E) + 1 distinct degrees, so these windows are small.
    type_window = Window.partitionBy("type")
    n_at_least = F.sum("n_vertices").over(type_window.orderBy(F.desc("degree")))
    return histogram.withColumn(
        "share_at_least", n_at_least / F.sum("n_vertices").over(type_window)
    )


def as_records(graph: Graph, *extra_cols: str) -> DataFrame:
    """Union vertices and edges into ``(kind, id, dst, label)`` rows, retaining ``extra_cols``."""
    vertices = graph.vertices.select(
        F.lit("vertex").alias("kind"),
        "id",
        F.lit(None).cast("string").alias("dst"),
        F.col("type").alias("label"),
        *extra_cols,
    )
    return vertices.union(
        graph.edges.select(F.lit("edge"), "src", "dst", "relationship", *extra_cols)
    )


def label_counts(graph: Graph) -> DataFrame:
    """Count distinct ids per vertex type and edges per relationship, as ``(kind, label, n)``."""
    records = as_records(
        Graph(graph.vertices.select("id", "type").distinct(), graph.edges)
    )
    return records.groupBy("kind", "label").agg(F.count("*").alias("n"))


def label_growth(history: Graph, through_batch: int) -> DataFrame:
    """Compute ``label_counts`` as of ``through_batch`` (``n_before``) and overall (``n_after``)."""
    first_seen = history.vertices.groupBy("id", "type").agg(
        F.min("batch_id").alias("batch_id")
    )
    return (
        as_records(Graph(first_seen, history.edges), "batch_id")
        .groupBy("kind", "label")
        .agg(
            F.count_if(F.col("batch_id") <= through_batch).alias("n_before"),
            F.count("*").alias("n_after"),
        )
    )


def weighted_graph(graph: Graph) -> Graph:
    """Deduplicate the graph and add a weight ``n``: degree for vertices, multiplicity for edges."""
    weights = degrees(graph.edges).select("id", F.col("degree").alias("n"))
    vertices = lookup_join(
        graph.vertices.select("id", "type").distinct(), weights, "id", "left"
    )
    edges = graph.edges.groupBy("src", "dst", "relationship").agg(
        F.count("*").alias("n")
    )
    return Graph(vertices.fillna({"n": 0}), edges)
