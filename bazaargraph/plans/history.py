"""Jobs that write the graph history, and that read, audit and repair existing histories."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from bazaargraph.operators.audit import batch_integrity, find_replays, drop_batches
from bazaargraph.operators.graph import (
    as_records,
    event_edges,
    event_vertices,
    label_growth,
    weighted_graph,
)
from bazaargraph.plans.common_sql import (
    ARCHIVE_CTE,
    EVENT_GRAPH_CTE,
    HISTORY_CTE,
    LANDED_EVENTS_CTE,
)
from bazaargraph.schema import Graph
from bazaargraph.sources.archive import (
    parse_archived_graph,
    compact_tables,
    skipped_files,
)
from bazaargraph.sources.batch_tables import INITIAL_BATCH_ID
from bazaargraph.sources.history import GraphHistory
from bazaargraph.sources.landing import MAX_FILES, stream_stored_files
from bazaargraph.sources.scratch import new_scratch_path
from bazaargraph.sources.tables import (
    read_table,
    read_stored_edges,
    read_stored_events,
    read_stored_graph,
    stream_table,
)
from bazaargraph.sources.versions import VersionedTables
from bazaargraph.streaming.graph import GraphWriter


def stream_graph_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int = MAX_FILES,
    console: bool = False,
) -> DataFrame:
    """Append each micro-batch's graph to the CSV history, and return that history with counts."""
    writer = GraphWriter(
        spark, output or new_scratch_path(spark, "history"), console=console
    )
    writer.catch_up(stream_stored_files(spark, data_dir, max_files))
    return as_records(weighted_graph(writer.history.read()), "n")


STREAM_GRAPH_HISTORY_SQL = f"""
WITH {LANDED_EVENTS_CTE}, events AS (
    SELECT nullif(user_id, '') AS u, nullif(product_id, '') AS p, nullif(seller_id, '') AS s,
           nullif(action_type, '') AS action
    FROM landed
), edges AS (
    SELECT u AS id, p AS dst, action AS label FROM events
    UNION ALL SELECT s, p, 'PROPOSE' FROM events
), vertices AS (
    SELECT DISTINCT unnest([u, p, s]) AS id, unnest(['USER', 'PRODUCT', 'SELLER']) AS type
    FROM events
), degrees AS (
    SELECT id, count(*) AS n FROM (SELECT unnest([id, dst]) AS id FROM edges) GROUP BY id
)
SELECT 'edge' AS kind, id, dst, label, count(*) AS n FROM edges GROUP BY ALL
UNION ALL
SELECT 'vertex', v.id, NULL, type, n
FROM vertices v JOIN degrees d ON v.id IS NOT DISTINCT FROM d.id"""


class _DrillStop(Exception):
    """Raised deliberately to test checkpoint recovery."""


def _stop_before_commit(graph: Graph, batch_id: int) -> None:
    raise _DrillStop(f"recovery drill: stopping after the write of batch {batch_id}")


def graph_history_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Extend the stored history with new events, and report its growth by type and relationship.

    The job also tests recovery. It injects a failure at the worst-case point, after a batch is
    written but before it is committed, and then restarts from the checkpoint.
    """
    output = output or new_scratch_path(spark, "history")
    stream = stream_table(spark, data_dir, "market_events", max_files)
    failing_writer = GraphWriter(spark, output, on_batch=_stop_before_commit)
    failing_writer.open_with(read_stored_graph(spark, data_dir))
    try:
        failing_writer.catch_up(stream)
    except StreamingQueryException as exc:
        if _DrillStop.__name__ not in str(exc):
            raise
    resumed_writer = GraphWriter(spark, output).catch_up(stream)
    return label_growth(resumed_writer.history.read(), through_batch=INITIAL_BATCH_ID)


GRAPH_HISTORY_RESUME_SQL = f"""
WITH {EVENT_GRAPH_CTE}, vertices AS (
    SELECT nullif(id, '') AS id, nullif(type, '') AS label, bool_or(is_old) AS is_old
    FROM (SELECT id, type, true AS is_old FROM vertex_history
          UNION ALL SELECT *, false FROM mentions)
    GROUP BY 1, 2
), entries AS (
    SELECT 'vertex' AS kind, label, is_old FROM vertices
    UNION ALL SELECT 'edge', nullif(relationship, ''), true FROM edge_history
    UNION ALL SELECT 'edge', nullif(relationship, ''), false FROM event_edges
)
SELECT kind, label, count(*) FILTER (is_old) AS n_before, count(*) AS n_after
FROM entries GROUP BY kind, label"""


def sink_vertices_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialise a CSV history with the vertices of the stored events, and read them back."""
    vertex_table = GraphHistory(
        spark, output or new_scratch_path(spark, "history")
    ).vertices
    vertex_table.append(
        event_vertices(read_stored_events(spark, data_dir)), INITIAL_BATCH_ID
    )
    return vertex_table.read().drop("batch_id")


SINK_VERTICES_CSV_SQL = f"""
WITH {EVENT_GRAPH_CTE} SELECT nullif(id, '') AS id, type FROM (SELECT DISTINCT * FROM mentions)"""


def sink_edges_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialise a CSV history with the edges of the stored events, and read them back."""
    edge_table = GraphHistory(spark, output or new_scratch_path(spark, "history")).edges
    edge_table.append(
        event_edges(read_stored_events(spark, data_dir)), INITIAL_BATCH_ID
    )
    return edge_table.read().drop("batch_id")


SINK_EDGES_CSV_SQL = f"""
WITH {EVENT_GRAPH_CTE}
SELECT nullif(src, '') AS src, nullif(dst, '') AS dst, nullif(relationship, '') AS relationship
FROM event_edges"""


def scan_csv_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the CSV archive's valid part files."""
    return as_records(
        parse_archived_graph(read_table(spark, data_dir, "history_files"))
    )


SCAN_CSV_HISTORY_SQL = f"WITH {ARCHIVE_CTE} SELECT * FROM archived"


def scan_csv_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the part files skipped when reading the CSV archive, with the reason for each."""
    return skipped_files(read_table(spark, data_dir, "history_files"))


SCAN_CSV_TOLERANT_SQL = f"""
WITH {ARCHIVE_CTE}
SELECT file_path, if(lines IS NULL, 'unreadable', 'no_header') AS fault
FROM parts WHERE lines[1] IS DISTINCT FROM if(is_edges, 'src,dst,relationship', 'id,type')
UNION SELECT file_path, 'broken_line' FROM part_lines WHERE NOT regexp_matches(line, shape)"""


def history_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the archive's small CSV files into two tables, aggregating duplicates into counts."""
    tables = VersionedTables(
        spark, output or new_scratch_path(spark, "compact-archive")
    )
    tables.replace(compact_tables(read_table(spark, data_dir, "history_files")))
    return as_records(Graph(tables.read("vertices"), tables.read("edges")), "n_records")


HISTORY_COMPACTION_SQL = f"""
WITH {ARCHIVE_CTE} SELECT *, count(*) AS n_records FROM archived GROUP BY ALL"""


def history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each stored batch for partial or duplicate writes."""
    return batch_integrity(read_stored_graph(spark, data_dir))


HISTORY_INTEGRITY_SQL = f"""
WITH {HISTORY_CTE}, findings AS (
    SELECT batch_id, 'vertex' AS what FROM vertex_history
    UNION ALL SELECT batch_id, 'unique' FROM (SELECT DISTINCT * FROM vertex_history)
    UNION ALL SELECT batch_id, 'edge' FROM edge_history
    UNION ALL SELECT batch_id, 'offer' FROM edge_history WHERE relationship = 'PROPOSE'
    UNION ALL SELECT batch_id, 'dangling'
              FROM (SELECT batch_id, id FROM ends EXCEPT SELECT batch_id, id FROM vertex_history)
    UNION ALL SELECT batch_id, 'isolated'
              FROM (SELECT batch_id, id FROM vertex_history EXCEPT SELECT batch_id, id FROM ends)
), batches AS (
    SELECT batch_id, count(*) FILTER (what = 'vertex') AS n_vertices,
           count(*) FILTER (what = 'edge') AS n_edges, count(*) FILTER (what = 'offer') AS n_offers,
           count(*) FILTER (what = 'vertex') - count(*) FILTER (what = 'unique') AS n_repeated,
           count(*) FILTER (what = 'dangling') AS n_dangling,
           count(*) FILTER (what = 'isolated') AS n_isolated
    FROM findings GROUP BY batch_id
)
SELECT *, n_repeated + n_dangling + n_isolated = 0 AND n_edges = 2 * n_offers AS sound FROM batches
"""


def replayed_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List batches that duplicate an earlier batch, and write the edge history without them."""
    edges = read_stored_edges(spark, data_dir)
    duplicate_batches = find_replays(edges)
    repaired_tables = VersionedTables(
        spark, output or new_scratch_path(spark, "repaired")
    )
    repaired_tables.replace({"edge_history": drop_batches(edges, duplicate_batches)})
    return duplicate_batches


REPLAYED_BATCHES_SQL = """
WITH contents AS (
    SELECT batch_id, count(*) AS n_edges,
           list([src, dst, relationship] ORDER BY src, dst, relationship) AS content
    FROM edge_history GROUP BY batch_id
)
SELECT batch_id, min(batch_id) OVER (PARTITION BY content) AS original_batch_id, n_edges
FROM contents QUALIFY batch_id > original_batch_id"""
