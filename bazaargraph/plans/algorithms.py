"""Jobs that run iterative algorithms on the historical graph."""

from pyspark.sql import DataFrame, SparkSession

from bazaargraph.operators import centrality, structure
from bazaargraph.plans.common_sql import NEIGHBOURS_CTE
from bazaargraph.sources.tables import read_stored_edges, read_stored_graph

_INTERACTIONS = """
links AS MATERIALIZED (
    SELECT src, dst, count(*) AS weight FROM edge_history
    WHERE src IS NOT NULL AND dst IS NOT NULL AND relationship IN ('AIME', 'VOUT', 'ACHAT')
    GROUP BY src, dst
), arcs AS MATERIALIZED (
    SELECT 'USER' AS side, src AS id, 'PRODUCT' AS to_side, dst AS to_id, weight FROM links
    UNION ALL SELECT 'PRODUCT', dst, 'USER', src, weight FROM links
)"""


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components to identify the main marketplace and isolated subgraphs."""
    return structure.connected_components(read_stored_graph(spark, data_dir))


CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {NEIGHBOURS_CTE}, ids AS (
    SELECT id FROM vertex_history UNION SELECT unnest([src, dst]) FROM edge_history
), labelled(id, component) USING KEY (id) AS (
    SELECT id, id FROM ids WHERE id IS NOT NULL
    UNION ALL
    SELECT neighbour, min(sender.component)
    FROM labelled sender JOIN links USING (id) JOIN recurring.labelled held ON held.id = neighbour
    WHERE sender.component < held.component GROUP BY neighbour
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labelled"""


def vertex_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users, products and sellers by PageRank."""
    return centrality.pagerank(read_stored_edges(spark, data_dir))


VERTEX_PAGERANK_SQL = f"""
WITH RECURSIVE {NEIGHBOURS_CTE}, walk(step, id, score) AS (
    SELECT 0, id, 1 / count(*) OVER () FROM vertices
    UNION ALL
    SELECT step + 1, neighbour,
           0.15 / (SELECT count(*) FROM vertices) + 0.85 * sum(score / n_neighbours)
    FROM walk JOIN vertices USING (id) JOIN links USING (id)
    WHERE step < 20 GROUP BY step, neighbour
)
SELECT id, score FROM walk WHERE step = 20"""


def seller_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run personalized PageRank from the largest seller to find its potential customers."""
    edges = read_stored_edges(spark, data_dir)
    return centrality.personalized_pagerank(edges, centrality.largest_seller(edges))


SELLER_AFFINITY_SQL = f"""
WITH RECURSIVE {NEIGHBOURS_CTE}, largest AS (
    SELECT src AS source FROM edge_history
    WHERE relationship = 'PROPOSE' AND dst IS NOT NULL AND src IN (SELECT id FROM vertices)
    GROUP BY src ORDER BY count(DISTINCT dst) DESC, src LIMIT 1
), walk(step, id, source, score) AS (
    SELECT 0, id, (FROM largest), CAST(id IN (FROM largest) AS DOUBLE) FROM vertices
    UNION ALL
    SELECT step + 1, neighbour, source,
           if(neighbour = source, 0.15, 0) + 0.85 * sum(score / n_neighbours)
    FROM walk JOIN vertices USING (id) JOIN links USING (id)
    WHERE step < 10 GROUP BY step, neighbour, source
)
SELECT id, source, score FROM walk WHERE step = 10 AND score > 0"""


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub scores for users and authority scores for products."""
    return centrality.hubs_and_authorities(read_stored_edges(spark, data_dir))


HUBS_AND_AUTHORITIES_SQL = f"""
WITH RECURSIVE {_INTERACTIONS}, scores(step, side, id, score) AS (
    SELECT DISTINCT 0, 'USER', src, CAST(1 AS DOUBLE) FROM links
    UNION ALL
    SELECT step + 1, to_side, to_id, sum(score) / sum(sum(score)) OVER ()
    FROM scores JOIN arcs USING (side, id) WHERE step < 20 GROUP BY step, to_side, to_id
)
SELECT id, if(side = 'USER', 'hub', 'authority') AS role, score FROM scores WHERE step >= 19"""


def taste_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users and products using label propagation."""
    return structure.taste_communities(read_stored_edges(spark, data_dir))


TASTE_COMMUNITIES_SQL = f"""
WITH RECURSIVE {_INTERACTIONS}, members(step, side, id, community) AS (
    SELECT DISTINCT 0, 'PRODUCT', dst, dst FROM links
    UNION ALL
    SELECT step + 1, to_side, to_id, community
    FROM members JOIN arcs USING (side, id) WHERE step < 10
    GROUP BY step, to_side, to_id, community
    QUALIFY row_number() OVER (PARTITION BY to_id ORDER BY sum(weight) DESC, community) = 1
)
SELECT id, side, community, count(*) OVER (PARTITION BY community) AS community_size
FROM members WHERE step >= 9"""


def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's 3-core by iteratively removing low-degree vertices."""
    return structure.find_k_core(read_stored_edges(spark, data_dir), k=3)


DENSE_CORE_SQL = f"""
WITH RECURSIVE {NEIGHBOURS_CTE}, peeled(id, core_degree) USING KEY (id) AS (
    SELECT id, n_neighbours FROM vertices
    UNION ALL
    SELECT neighbour, held.core_degree - count(*)
    FROM peeled gone JOIN links USING (id) JOIN recurring.peeled held ON held.id = neighbour
    WHERE gone.core_degree < 3 AND held.core_degree >= 3 GROUP BY neighbour, held.core_degree
)
SELECT * FROM peeled JOIN vertices USING (id) WHERE core_degree >= 3"""


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path distances from each of the three highest-degree vertices."""
    return structure.hop_distances(read_stored_edges(spark, data_dir))


HOP_DISTANCES_SQL = f"""
WITH RECURSIVE {NEIGHBOURS_CTE}, reached(landmark, id, hops) USING KEY (landmark, id) AS (
    (SELECT id, id, 0 FROM vertices ORDER BY n_neighbours DESC, id LIMIT 3)
    UNION ALL
    SELECT DISTINCT front.landmark, neighbour, front.hops + 1
    FROM reached front JOIN links USING (id)
    ANTI JOIN recurring.reached seen ON seen.landmark = front.landmark AND seen.id = neighbour
)
SELECT * FROM reached"""
