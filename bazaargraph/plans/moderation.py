"""Moderation jobs that detect buying rings and purge banned accounts from the history."""

from pyspark.sql import DataFrame, SparkSession

from bazaargraph.operators import moderation
from bazaargraph.operators.graph import as_records
from bazaargraph.plans.common_sql import EVENT_TIME_SQL
from bazaargraph.schema import Graph
from bazaargraph.sources.scratch import new_scratch_path
from bazaargraph.sources.tables import read_table, read_stored_events, read_stored_graph
from bazaargraph.sources.versions import VersionedTables


def buying_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users who repeatedly buy the same products within an hour of each other."""
    events = read_stored_events(spark, data_dir).union(
        read_table(spark, data_dir, "audit_events")
    )
    return moderation.buying_rings(events)


BUYING_RINGS_SQL = f"""
WITH RECURSIVE bought AS (
    SELECT DISTINCT user_id, product_id, epoch_us({EVENT_TIME_SQL}) AS micros
    FROM (FROM market_events UNION ALL FROM audit_events) WHERE action_type = 'ACHAT'
), partners AS MATERIALIZED (
    SELECT a.user_id, b.user_id AS partner FROM bought a JOIN bought b USING (product_id)
    WHERE a.user_id <> b.user_id AND abs(a.micros - b.micros) <= 3600000000
    GROUP BY ALL HAVING count(DISTINCT product_id) >= 3
), reached(user_id, other) AS (
    SELECT user_id, user_id FROM partners
    UNION SELECT partner, other FROM reached JOIN partners USING (user_id) WHERE other < partner
), members AS (
    SELECT user_id, min(other) AS ring, count(*) OVER (PARTITION BY min(other)) AS ring_size
    FROM reached GROUP BY user_id
)
SELECT user_id, ring, ring_size, count(*) AS n_partners
FROM members JOIN partners USING (user_id) WHERE ring_size >= 3 GROUP BY ALL"""


def banned_account_purge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete banned accounts from a stored history, with their edges and orphaned vertices.

    Both tables are replaced atomically in a new version. Earlier versions remain until expired.
    """
    tables = VersionedTables(spark, output or new_scratch_path(spark, "history"))

    def read_history() -> Graph:
        return Graph(*map(tables.read, Graph._fields))

    if tables.is_empty():
        tables.replace(read_stored_graph(spark, data_dir)._asdict())
    banned_ids = moderation.banned_ids(read_table(spark, data_dir, "account_reviews"))
    tables.replace(moderation.drop_accounts(read_history(), banned_ids)._asdict())
    return as_records(read_history(), "batch_id").select(
        "kind", "batch_id", "id", "dst", "label"
    )


BANNED_ACCOUNT_PURGE_SQL = """
WITH banned AS (
    SELECT id FROM account_reviews WHERE id IS NOT NULL AND verdict IS NOT NULL
    GROUP BY id, type HAVING arg_max(verdict, review_id) IN ('robot', 'self_dealing', 'ring')
), edges AS (
    SELECT *, (src IN (FROM banned) OR dst IN (FROM banned)) IS TRUE AS goes FROM edge_history
), orphans AS (
    SELECT batch_id, id FROM (SELECT batch_id, unnest([src, dst]) AS id, goes FROM edges)
    GROUP BY ALL HAVING bool_and(goes)
)
SELECT 'vertex' AS kind, batch_id, id, NULL AS dst, type AS label
FROM vertex_history ANTI JOIN banned USING (id) ANTI JOIN orphans USING (batch_id, id)
UNION ALL SELECT 'edge', batch_id, src, dst, relationship FROM edges WHERE NOT goes"""
