"""Dashboard jobs and the end-to-end streaming application that feeds the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from bazaargraph.operators import dashboard, graph
from bazaargraph.operators.sampling import sample_rows
from bazaargraph.plans.common_sql import (
    ARCHIVE_CTE,
    HISTORY_CTE,
    LANDED_EVENTS_CTE,
    PRIMARY_TYPE_SQL,
)
from bazaargraph.schema import Graph
from bazaargraph.sources.archive import parse_archived_graph
from bazaargraph.sources.landing import MAX_FILES
from bazaargraph.sources.replay import LandingReplay
from bazaargraph.sources.scratch import new_scratch_path
from bazaargraph.sources.tables import (
    read_table,
    read_stored_edges,
    read_stored_graph,
    read_stored_vertices,
    stream_table,
)
from bazaargraph.sources.versions import VersionedTables
from bazaargraph.streaming.application import Marketplace
from bazaargraph.streaming.metrics import ExactHeadlineCounts

_ENTITY_COUNTS = """
count(*) FILTER (type = 'USER') AS n_users, count(*) FILTER (type = 'PRODUCT') AS n_products,
count(*) FILTER (type = 'SELLER') AS n_sellers"""


def marketplace_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Replay the landing files through the full application and return its headline metrics."""
    output = output or new_scratch_path(spark, "marketplace")
    application = Marketplace(
        spark, f"{output}/landing", f"{output}/tables", f"{output}/progress"
    )
    application.replay(LandingReplay(spark, data_dir, f"{output}/replay", max_files))
    return application.headline()


# The four headline counts that do not depend on micro-batch boundaries.
LANDED_HEADLINE_SQL = f"""
WITH {LANDED_EVENTS_CTE}, mentions AS (
    SELECT unnest([user_id, product_id, seller_id]) AS id,
           unnest(['USER', 'PRODUCT', 'SELLER']) AS type
    FROM landed
)
SELECT {_ENTITY_COUNTS}, 2 * (SELECT count(*) FROM landed) AS n_interactions
FROM (SELECT {PRIMARY_TYPE_SQL} AS type FROM mentions GROUP BY nullif(id, ''))"""


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four headline counts from the CSV archive, skipping unreadable files."""
    return dashboard.headline_tiles(
        parse_archived_graph(read_table(spark, data_dir, "history_files"))
    )


DASHBOARD_METRICS_SQL = f"""
WITH {ARCHIVE_CTE}, typed AS (
    SELECT id, {PRIMARY_TYPE_SQL} AS type
    FROM (SELECT id, label AS type FROM archived WHERE kind = 'vertex') GROUP BY id
), counts AS (
    SELECT {_ENTITY_COUNTS}, (SELECT count(*) FROM archived WHERE kind = 'edge') AS n_edges,
           count(*) AS n_ids
    FROM typed
)
SELECT n_ids > 0 AND n_edges > 0 AS ready, if(ready, n_users, NULL) AS n_users,
       if(ready, n_products, NULL) AS n_products, if(ready, n_sellers, NULL) AS n_sellers,
       if(ready, n_edges, NULL) AS n_interactions
FROM counts"""


def stream_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Incrementally update the four exact headline counts, reading only new history rows."""
    history = Graph(
        stream_table(spark, data_dir, "vertex_history", max_files),
        stream_table(spark, data_dir, "edge_history", max_files),
    )
    job = ExactHeadlineCounts(spark, output or new_scratch_path(spark, "headline"))
    return job.catch_up(graph.as_records(history)).result()


STREAM_DASHBOARD_REFRESH_SQL = f"""
WITH {HISTORY_CTE}
SELECT {_ENTITY_COUNTS}, (SELECT count(*) FROM edge_history) AS n_interactions FROM typed"""


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users, products and sellers in the history, using each id's primary type."""
    return dashboard.entity_counts(read_stored_vertices(spark, data_dir))


ENTITY_COUNTS_SQL = f"WITH {HISTORY_CTE} SELECT {_ENTITY_COUNTS} FROM typed"


def interaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges in the history."""
    return dashboard.interaction_count(read_stored_edges(spark, data_dir))


INTERACTION_COUNT_SQL = "SELECT count(*) AS n_interactions FROM edge_history"


def graph_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the history has both vertices and edges, with the headline counts if so."""
    return dashboard.headline_tiles(read_stored_graph(spark, data_dir))


GRAPH_READY_SQL = f"""
SELECT ready, if(ready, COLUMNS('^n_'), NULL)
FROM (SELECT *, n_interactions > 0 AND EXISTS (FROM vertex_history) AS ready
      FROM ({STREAM_DASHBOARD_REFRESH_SQL}))"""


def dashboard_subgraph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sample 250 edges and publish them as a simple graph with vertex types and colours."""
    history = read_stored_graph(spark, data_dir)
    tables = VersionedTables(spark, output or new_scratch_path(spark, "picture"))
    tables.publish(
        lambda version_dir: dashboard.build_graph_preview(history, folder=version_dir)
    )
    return tables.read("arrows")


def sample_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly 250 edges from the full history."""
    return sample_rows(read_stored_edges(spark, data_dir)).drop("draw_order")


def vertex_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and display colour of each id in the vertex history."""
    vertices = graph.unique_vertices(read_stored_vertices(spark, data_dir))
    return dashboard.with_color(vertices.drop("n_types"))


_COLOR = """
CASE type WHEN 'USER' THEN 'skyblue' WHEN 'PRODUCT' THEN 'lightgreen' WHEN 'SELLER' THEN 'salmon'
          ELSE 'gray' END"""

VERTEX_COLORS_SQL = f"WITH {HISTORY_CTE} SELECT id, type, {_COLOR} AS color FROM typed"


def resolve_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and colour of each edge endpoint, including those with no vertex row."""
    return dashboard.with_color(
        graph.resolve_endpoints(read_stored_graph(spark, data_dir))
    )


RESOLVE_ENDPOINTS_SQL = f"""
WITH {HISTORY_CTE}
SELECT d.id, n_types IS NOT NULL AS known, type, {_COLOR} AS color
FROM degrees d LEFT JOIN typed t ON d.id IS NOT DISTINCT FROM t.id"""
