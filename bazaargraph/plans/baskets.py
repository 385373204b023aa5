"""Jobs on two-hop patterns: products that share buyers, and sellers that share products."""

from pyspark.sql import DataFrame, SparkSession

from bazaargraph.operators import baskets, sellers
from bazaargraph.operators.similarity import find_similar_products
from bazaargraph.operators.squares import count_user_four_cycles
from bazaargraph.sources.tables import read_stored_events, read_stored_graph

_BOUGHT = """
bought AS (
    SELECT DISTINCT user_id, product_id FROM market_events
    WHERE action_type = 'ACHAT' AND user_id IS NOT NULL AND product_id IS NOT NULL
), together AS (
    SELECT user_id, a.product_id AS product_a, b.product_id AS product_b
    FROM bought a JOIN bought b USING (user_id) WHERE a.product_id <> b.product_id
), pairs AS (
    SELECT product_a, product_b, count(*) AS n_both FROM together GROUP BY ALL
)"""


def co_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List product pairs co-purchased by multiple users, with confidence and lift."""
    return baskets.association_rules(
        baskets.purchase_links(read_stored_events(spark, data_dir))
    )


CO_PURCHASED_PRODUCTS_SQL = f"""
WITH {_BOUGHT}, buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY ALL)
SELECT pairs.*, a.n AS n_a, b.n AS n_b, n_both / a.n AS confidence,
       n_both * (SELECT count(DISTINCT user_id) FROM bought) / (a.n * b.n) AS lift
FROM pairs JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b
WHERE product_a < product_b AND n_both >= 2"""


def also_bought_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five products per buyer based on co-purchase counts."""
    return baskets.suggest_products(
        baskets.purchase_links(read_stored_events(spark, data_dir))
    )


ALSO_BOUGHT_SUGGESTIONS_SQL = f"""
WITH {_BOUGHT}, related AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY product_a ORDER BY n_both DESC, product_b) <= 10
), candidates AS (
    SELECT user_id, product_b AS product_id, CAST(sum(n_both) AS BIGINT) AS score
    FROM bought JOIN related ON product_a = bought.product_id GROUP BY user_id, product_b
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INT)
           AS rank,
       product_id, score
FROM candidates ANTI JOIN bought USING (user_id, product_id) QUALIFY rank <= 5"""


def purchase_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each buyer's four-cycles in the purchase graph to detect coordinated buying."""
    return count_user_four_cycles(
        baskets.purchase_links(read_stored_events(spark, data_dir))
    )


PURCHASE_SQUARES_SQL = f"""
WITH {_BOUGHT}, squares AS (
    SELECT user_id, sum(n_both - 1) AS n
    FROM together JOIN pairs USING (product_a, product_b) WHERE product_a < product_b GROUP BY ALL
)
SELECT user_id, count(*) AS n_products, CAST(coalesce(max(n), 0) AS BIGINT) AS n_squares
FROM bought LEFT JOIN squares USING (user_id) GROUP BY user_id"""


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with similar audiences, such as duplicate listings. The result is exact."""
    return find_similar_products(
        baskets.user_product_links(read_stored_events(spark, data_dir))
    )


APPROX_SIMILAR_PRODUCTS_SQL = """
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM (SELECT DISTINCT user_id, product_id FROM market_events)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences a JOIN audiences b USING (user_id) WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size HAVING n_shared >= 3 AND similarity >= 0.5"""


def user_seller_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that connect each user-seller pair."""
    return sellers.user_seller_paths(read_stored_graph(spark, data_dir))


USER_SELLER_PATHS_SQL = """
WITH edges AS (SELECT DISTINCT src, dst, relationship FROM edge_history)
SELECT u.src AS user_id, s.src AS seller_id, count(DISTINCT dst) AS n_products,
       count(DISTINCT dst) FILTER (u.relationship = 'ACHAT') AS n_bought
FROM edges u JOIN edges s USING (dst)
WHERE u.relationship IN ('AIME', 'VOUT', 'ACHAT') AND s.relationship = 'PROPOSE'
    AND u.src IN (SELECT id FROM vertex_history WHERE type = 'USER')
    AND s.src IN (SELECT id FROM vertex_history WHERE type = 'SELLER')
GROUP BY ALL"""


def competing_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers who offer the same products and compare their prices."""
    return sellers.competing_sellers(read_stored_events(spark, data_dir))


COMPETING_SELLERS_SQL = """
WITH offers AS (
    SELECT seller_id, product_id, min(price) FILTER (price > 0 AND isfinite(price)) AS best,
           count(*) OVER (PARTITION BY seller_id) AS n_offered
    FROM market_events WHERE seller_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY seller_id, product_id
)
SELECT a.seller_id AS seller_a, b.seller_id AS seller_b, count(*) AS n_shared,
       count(*) / (a.n_offered + b.n_offered - count(*)) AS overlap,
       count(*) FILTER (a.best < b.best) AS n_a_cheaper,
       count(*) FILTER (b.best < a.best) AS n_b_cheaper
FROM offers a JOIN offers b USING (product_id) WHERE a.seller_id < b.seller_id
GROUP BY a.seller_id, b.seller_id, a.n_offered, b.n_offered"""


def closest_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each seller's top five competitors by Jaccard similarity of their product sets."""
    return sellers.closest_rivals(read_stored_events(spark, data_dir))


CLOSEST_RIVALS_SQL = f"""
WITH pairs AS (
    SELECT unnest([seller_a, seller_b]) AS seller_id, unnest([seller_b, seller_a]) AS rival_id,
           n_shared, overlap
    FROM ({COMPETING_SELLERS_SQL})
)
SELECT seller_id,
       CAST(row_number() OVER (PARTITION BY seller_id ORDER BY overlap DESC, rival_id) AS INT)
           AS rank,
       rival_id, n_shared, overlap
FROM pairs QUALIFY rank <= 5"""
