"""Jobs that upsert into keyed tables."""

from pyspark.sql import DataFrame, SparkSession

from bazaargraph.plans.common_sql import EVENT_GRAPH_CTE, STORED_EVENTS_CTE
from bazaargraph.sources.scratch import new_scratch_path
from bazaargraph.sources.tables import (
    read_stored_edges,
    read_stored_events,
    read_stored_vertices,
    stream_table,
)
from bazaargraph.streaming.upserts import DegreeTable, ProductCatalog, VertexRegistry


def vertex_registry_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge event vertices into the registry and label each vertex new, returning or inactive."""
    registry = VertexRegistry(spark, output or new_scratch_path(spark, "registry"))
    registry.open_with(read_stored_vertices(spark, data_dir))
    registry.merge(read_stored_events(spark, data_dir))
    return registry.result()


VERTEX_REGISTRY_MERGE_SQL = f"""
WITH {EVENT_GRAPH_CTE}, known AS (
    SELECT id, type, max(batch_id) AS last_batch_id FROM vertex_history
    WHERE id IS NOT NULL AND type IN ('USER', 'PRODUCT', 'SELLER') GROUP BY ALL
), recent AS (
    SELECT id, type, count(*) AS n FROM mentions WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, type,
       CASE WHEN last_batch_id IS NULL THEN 'new' WHEN n IS NULL THEN 'inactive'
            ELSE 'returning' END AS status,
       coalesce(n, 0) AS n_events, last_batch_id
FROM known FULL JOIN recent USING (id, type)"""


def degree_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Incrementally update all-time vertex degrees per micro-batch without rereading history."""
    job = DegreeTable(spark, output or new_scratch_path(spark, "degree-table"))
    job.open_with(read_stored_edges(spark, data_dir))
    return job.catch_up(
        stream_table(spark, data_dir, "market_events", max_files)
    ).result()


DEGREE_TABLE_UPSERT_SQL = f"""
WITH {EVENT_GRAPH_CTE}, ends AS (
    SELECT unnest([src, dst]) AS id, unnest([false, true]) AS inward
    FROM (SELECT src, dst FROM event_edges UNION ALL SELECT src, dst FROM edge_history)
)
SELECT id, count(*) FILTER (inward) AS in_degree, count(*) FILTER (NOT inward) AS out_degree,
       count(*) AS degree
FROM ends WHERE id IS NOT NULL GROUP BY id"""


def product_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain each product's latest seller, category and price from an out-of-order stream."""
    job = ProductCatalog(spark, output or new_scratch_path(spark, "catalog"))
    return job.catch_up(
        stream_table(spark, data_dir, "market_events", max_files)
    ).result()


PRODUCT_CATALOG_UPSERT_SQL = f"""
WITH {STORED_EVENTS_CTE}
SELECT product_id,
       last(seller_id ORDER BY event_time, file_id) FILTER (seller_id IS NOT NULL) AS seller_id,
       last(product_cat ORDER BY event_time, file_id) FILTER (product_cat IS NOT NULL)
           AS product_cat,
       last(usable_price ORDER BY event_time, file_id) FILTER (usable_price IS NOT NULL) AS price,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM timed WHERE product_id IS NOT NULL GROUP BY product_id"""
