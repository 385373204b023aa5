"""Jobs that build the vertex and edge tables and compute degrees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaargraph.operators import graph
from bazaargraph.operators.ranking import preview_rows
from bazaargraph.plans.common_sql import EVENT_GRAPH_CTE, HISTORY_CTE
from bazaargraph.schema import PRODUCT, PURCHASE, SELLER, USER
from bazaargraph.sources.tables import (
    read_stored_edges,
    read_stored_events,
    read_stored_graph,
    read_stored_vertices,
)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full vertex table (id, type) from the stored events."""
    return graph.event_vertices(read_stored_events(spark, data_dir))


GRAPH_VERTICES_SQL = f"WITH {EVENT_GRAPH_CTE} SELECT DISTINCT id, type FROM mentions"


def user_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct user vertices from the stored events."""
    return graph.entity_vertices(read_stored_events(spark, data_dir), USER)


USER_VERTICES_SQL = "SELECT DISTINCT user_id AS id, 'USER' AS type FROM market_events"


def product_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct product vertices from the stored events."""
    return graph.entity_vertices(read_stored_events(spark, data_dir), PRODUCT)


PRODUCT_VERTICES_SQL = (
    "SELECT DISTINCT product_id AS id, 'PRODUCT' AS type FROM market_events"
)


def seller_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct seller vertices from the stored events."""
    return graph.entity_vertices(read_stored_events(spark, data_dir), SELLER)


SELLER_VERTICES_SQL = (
    "SELECT DISTINCT seller_id AS id, 'SELLER' AS type FROM market_events"
)


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the edge table, with one interaction edge and one offer edge per stored event."""
    return graph.event_edges(read_stored_events(spark, data_dir))


GRAPH_EDGES_SQL = f"WITH {EVENT_GRAPH_CTE} SELECT * FROM event_edges"


def interaction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user-to-product edges from the stored events."""
    return graph.interaction_edges(read_stored_events(spark, data_dir))


INTERACTION_EDGES_SQL = """
SELECT user_id AS src, product_id AS dst, action_type AS relationship FROM market_events"""


def offer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seller-to-product edges from the stored events."""
    return graph.offer_edges(read_stored_events(spark, data_dir))


OFFER_EDGES_SQL = """
SELECT seller_id AS src, product_id AS dst, 'PROPOSE' AS relationship FROM market_events"""


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices by type and edges by relationship in the event graph."""
    return graph.label_counts(graph.build_graph(read_stored_events(spark, data_dir)))


GRAPH_SUMMARY_SQL = f"""
WITH {EVENT_GRAPH_CTE}
SELECT 'vertex' AS kind, type AS label, count(*) AS n
FROM (SELECT DISTINCT * FROM mentions) GROUP BY type
UNION ALL SELECT 'edge', relationship, count(*) FROM event_edges GROUP BY relationship"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure product popularity and user and seller activity as degrees over all stored events."""
    return graph.event_degrees(read_stored_events(spark, data_dir))


VERTEX_DEGREES_SQL = f"""
WITH {EVENT_GRAPH_CTE}
SELECT id, count(*) FILTER (inward) AS in_degree, count(*) FILTER (NOT inward) AS out_degree,
       count(*) AS degree
FROM (SELECT unnest([src, dst]) AS id, unnest([false, true]) AS inward FROM event_edges)
GROUP BY id"""


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree of each product in the edge history."""
    return graph.in_degrees(read_stored_edges(spark, data_dir))


IN_DEGREES_SQL = "SELECT dst, count(*) AS in_degree FROM edge_history GROUP BY dst"


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree of each user or seller in the edge history."""
    return graph.out_degrees(read_stored_edges(spark, data_dir))


OUT_DEGREES_SQL = "SELECT src, count(*) AS out_degree FROM edge_history GROUP BY src"


def batch_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vertex degrees per stored micro-batch, matching the streaming job's output."""
    return graph.degrees(read_stored_edges(spark, data_dir), by=["batch_id"])


BATCH_DEGREES_SQL = f"""
WITH {HISTORY_CTE}
SELECT batch_id, id, count(*) FILTER (inward) AS in_degree,
       count(*) FILTER (NOT inward) AS out_degree, count(*) AS degree
FROM ends GROUP BY batch_id, id"""


def preview_top_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the top 20 vertices in the history by total degree."""
    return preview_rows(
        graph.degrees(read_stored_edges(spark, data_dir)),
        order=[F.desc("degree"), "id"],
    )


PREVIEW_TOP_DEGREES_SQL = f"""
WITH {HISTORY_CTE} SELECT * FROM degrees ORDER BY degree DESC, id NULLS FIRST LIMIT 20"""


def top_connected_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 vertices in the history by each of in-degree, out-degree and total degree."""
    return graph.most_connected(read_stored_edges(spark, data_dir))


TOP_CONNECTED_VERTICES_SQL = f"""
WITH {HISTORY_CTE}
SELECT measure,
       CAST(row_number() OVER (PARTITION BY measure ORDER BY n_edges DESC, id) AS INT) AS rank,
       id, n_edges
FROM degrees UNPIVOT (n_edges FOR measure IN (in_degree, out_degree, degree))
WHERE id IS NOT NULL AND n_edges > 0 QUALIFY rank <= 20"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution per vertex type, to show the skew towards hubs."""
    return graph.degree_distribution(read_stored_graph(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {HISTORY_CTE}, histogram AS (
    SELECT type, coalesce(degree, 0) AS degree, count(*) AS n_vertices
    FROM typed LEFT JOIN degrees USING (id)
    WHERE id IS NOT NULL AND type IN ('USER', 'PRODUCT', 'SELLER') GROUP BY ALL
)
SELECT *, sum(n_vertices) OVER (PARTITION BY type ORDER BY degree DESC)
          / sum(n_vertices) OVER (PARTITION BY type) AS share_at_least
FROM histogram"""


def dedup_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the vertex history by id, keeping the primary type and reporting conflicts."""
    return graph.unique_vertices(read_stored_vertices(spark, data_dir))


DEDUP_VERTICES_SQL = f"WITH {HISTORY_CTE} SELECT * FROM typed"


def vertices_of_type(
    spark: SparkSession, data_dir: str, vertex_type: str = PRODUCT
) -> DataFrame:
    """Filter the deduplicated vertex history by primary type (products by default)."""
    return graph.vertices_of_type(dedup_vertices(spark, data_dir), vertex_type).drop(
        "n_types"
    )


VERTICES_OF_TYPE_SQL = (
    f"WITH {HISTORY_CTE} SELECT id, type FROM typed WHERE type = 'PRODUCT'"
)


def endpoint_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct source and destination ids in the edge history."""
    return graph.endpoint_ids(read_stored_edges(spark, data_dir))


ENDPOINT_IDS_SQL = (
    "SELECT src AS id FROM edge_history UNION SELECT dst FROM edge_history"
)


def vertices_touching(
    spark: SparkSession, data_dir: str, relationship: str = PURCHASE
) -> DataFrame:
    """Return the vertices incident to edges with the given relationship (purchases by default)."""
    matching_edges = read_stored_edges(spark, data_dir).filter(
        F.col("relationship") == relationship
    )
    return graph.incident_vertices(
        read_stored_vertices(spark, data_dir), matching_edges
    )


VERTICES_TOUCHING_SQL = """
WITH chosen AS (SELECT unnest([src, dst]) AS id FROM edge_history WHERE relationship = 'ACHAT')
SELECT DISTINCT v.id, type
FROM vertex_history v SEMI JOIN chosen c ON v.id IS NOT DISTINCT FROM c.id"""


def collapse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the history's parallel edges into a simple weighted graph, keeping the latest label."""
    return graph.collapse_edges(read_stored_edges(spark, data_dir), order="batch_id")


COLLAPSE_EDGES_SQL = """
SELECT src, dst, first(relationship ORDER BY batch_id DESC, relationship DESC NULLS LAST) AS label,
       count(*) AS n_edges
FROM edge_history GROUP BY src, dst"""
