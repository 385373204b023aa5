"""Batch reports on activity, sales and prices."""

from pyspark.sql import DataFrame, SparkSession

from bazaargraph.operators import activity, pricing, sales
from bazaargraph.plans.common_sql import STORED_EVENTS_CTE
from bazaargraph.sources.tables import read_stored_events


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events, users, purchases and revenue by day, city and category, with all subtotals."""
    return activity.activity_cube(read_stored_events(spark, data_dir))


ACTIVITY_CUBE_SQL = f"""
WITH {STORED_EVENTS_CTE}, labelled AS (
    SELECT *, CAST(event_time AS DATE) AS event_date,
           nullif(lower(trim(user_city, ' ')), '') AS city
    FROM stored
)
SELECT CAST(grouping(event_date, city, product_cat) AS INT) AS grouping_level,
       event_date, city, product_cat, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (action_type = 'ACHAT') AS n_purchases,
       coalesce(sum(usable_price) FILTER (action_type = 'ACHAT'), 0) AS revenue
FROM labelled GROUP BY CUBE (event_date, city, product_cat) HAVING count(*) > 0"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first active date."""
    return activity.cohort_retention(read_stored_events(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH {STORED_EVENTS_CTE}, users AS (
    SELECT user_id, min(event_date) AS cohort_date,
           count(*) OVER (PARTITION BY min(event_date)) AS cohort_size
    FROM timed WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT cohort_date, CAST(event_date - cohort_date AS INT) AS day_offset,
       count(DISTINCT user_id) AS n_active, cohort_size,
       count(DISTINCT user_id) / cohort_size AS retention
FROM timed JOIN users USING (user_id) GROUP BY cohort_date, event_date, cohort_size"""


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top 20 products by day-over-day increase in distinct users."""
    return activity.trending_products(read_stored_events(spark, data_dir))


TRENDING_PRODUCTS_SQL = f"""
WITH {STORED_EVENTS_CTE}, daily AS (
    SELECT event_date, product_id, count(DISTINCT user_id) AS n_users
    FROM timed WHERE product_id IS NOT NULL GROUP BY ALL
), gains AS (
    SELECT d.*, coalesce(b.n_users, 0) AS n_users_before, d.n_users - coalesce(b.n_users, 0) AS gain
    FROM daily d
    LEFT JOIN daily b ON b.product_id = d.product_id AND b.event_date = d.event_date - 1
)
SELECT event_date,
       CAST(row_number() OVER (PARTITION BY event_date ORDER BY gain DESC, product_id) AS INT)
           AS rank,
       product_id, n_users, n_users_before, gain
FROM gains WHERE gain > 0 QUALIFY rank <= 20"""


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 30-second windows where an action's count far exceeds its trailing 10-minute average."""
    return activity.activity_spikes(read_stored_events(spark, data_dir))


ACTIVITY_SPIKES_SQL = f"""
WITH {STORED_EVENTS_CTE}
SELECT *, CAST(coalesce(sum(n_events) OVER (
              PARTITION BY action_type ORDER BY window_start
              RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND INTERVAL 30 SECOND PRECEDING), 0)
          AS BIGINT) AS n_before
FROM (SELECT window_start, action_type, count(*) AS n_events FROM timed GROUP BY ALL)
QUALIFY n_events >= 10 AND 20 * n_events > 3 * n_before"""


def graph_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the graph's daily growth in users, products, sellers and edges."""
    return activity.graph_growth(read_stored_events(spark, data_dir))


GRAPH_GROWTH_SQL = f"""
WITH {STORED_EVENTS_CTE}, marked AS (
    SELECT *, event_date = min(event_date) OVER (PARTITION BY user_id) AS is_new_user,
           event_date = min(event_date) OVER (PARTITION BY product_id) AS is_new_product,
           event_date = min(event_date) OVER (PARTITION BY seller_id) AS is_new_seller
    FROM timed
), daily AS (
    SELECT event_date, count(DISTINCT user_id) FILTER (is_new_user) AS new_users,
           count(DISTINCT product_id) FILTER (is_new_product) AS new_products,
           count(DISTINCT seller_id) FILTER (is_new_seller) AS new_sellers, count(*) AS n_events
    FROM marked GROUP BY event_date
)
SELECT * EXCLUDE (n_events), CAST(sum(new_users) OVER so_far AS BIGINT) AS n_users,
       CAST(sum(new_products) OVER so_far AS BIGINT) AS n_products,
       CAST(sum(new_sellers) OVER so_far AS BIGINT) AS n_sellers,
       CAST(2 * sum(n_events) OVER so_far AS BIGINT) AS n_interactions
FROM daily WINDOW so_far AS (ORDER BY event_date)"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure for each product how many users go from like to intent to purchase, in that order."""
    return sales.purchase_funnel(read_stored_events(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""
WITH {STORED_EVENTS_CTE}, liked AS (
    SELECT *, min(event_time) FILTER (action_type = 'AIME')
                  OVER (PARTITION BY user_id, product_id) AS like_time
    FROM timed WHERE user_id IS NOT NULL AND product_id IS NOT NULL
), intended AS (
    SELECT *, min(event_time) FILTER (action_type = 'VOUT' AND event_time >= like_time)
                  OVER (PARTITION BY user_id, product_id) AS intent_time
    FROM liked WHERE like_time IS NOT NULL
)
SELECT product_id, count(DISTINCT user_id) AS n_liked,
       count(DISTINCT user_id) FILTER (intent_time IS NOT NULL) AS n_intended,
       count(DISTINCT user_id) FILTER (action_type = 'ACHAT' AND event_time >= intent_time)
           AS n_bought,
       n_bought / n_liked AS conversion
FROM intended GROUP BY product_id"""


def time_to_first_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a survival curve of products' time to first sale for each category."""
    return sales.time_to_first_sale(read_stored_events(spark, data_dir))


TIME_TO_FIRST_SALE_SQL = f"""
WITH {STORED_EVENTS_CTE}, used AS (FROM timed WHERE product_id IS NOT NULL), categories AS (
    SELECT product_id, product_cat FROM used GROUP BY product_id, product_cat
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY count(product_cat) DESC, product_cat) = 1
), waits AS (
    SELECT product_id, min(event_time) FILTER (action_type = 'ACHAT') AS sold,
           (epoch_us(coalesce(sold, (SELECT max(event_time) FROM used)))
            - epoch_us(min(event_time))) // 3600000000 AS wait_hours
    FROM used GROUP BY product_id
), hours AS (
    SELECT product_cat, wait_hours, count(sold) AS n_sold, count(*) - count(sold) AS n_unsold,
           CAST(sum(count(*)) OVER (PARTITION BY product_cat ORDER BY wait_hours DESC) AS BIGINT)
               AS n_at_risk
    FROM waits JOIN categories USING (product_id) GROUP BY product_cat, wait_hours
)
SELECT *, product(1 - n_sold / n_at_risk) OVER (PARTITION BY product_cat ORDER BY wait_hours)
              AS survival
FROM hours"""


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each category's ten best-selling products by distinct buyers."""
    return sales.rank_best_selling_products(read_stored_events(spark, data_dir))


TOP_PRODUCTS_BY_CATEGORY_SQL = """
WITH buyers AS (
    SELECT product_cat, product_id, count(DISTINCT user_id) AS n_buyers FROM market_events
    WHERE action_type = 'ACHAT' AND user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
)
SELECT product_cat,
       CAST(row_number() OVER (PARTITION BY product_cat ORDER BY n_buyers DESC, product_id) AS INT)
           AS rank,
       product_id, n_buyers
FROM buyers QUALIFY rank <= 10"""


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's products, users, sales and repeat buyers from deduplicated events."""
    return sales.seller_scorecard(read_stored_events(spark, data_dir))


SELLER_SCORECARD_SQL = """
WITH events AS (
    SELECT *, count(*) FILTER (action_type = 'ACHAT') OVER (PARTITION BY seller_id, user_id) AS n
    FROM (SELECT DISTINCT * EXCLUDE (file_id, landed_at) FROM market_events)
    WHERE seller_id IS NOT NULL
)
SELECT seller_id, count(DISTINCT product_id) AS n_products, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (action_type = 'ACHAT') AS n_purchases,
       count(DISTINCT user_id) FILTER (n >= 1) AS n_buyers,
       count(DISTINCT user_id) FILTER (n >= 2) AS n_repeat_buyers,
       coalesce(sum(price) FILTER (action_type = 'ACHAT' AND price > 0 AND isfinite(price)), 0)
           AS revenue
FROM events GROUP BY seller_id"""


def offer_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 price history for each seller and product."""
    return pricing.build_price_history(read_stored_events(spark, data_dir))


_QUOTES = """
quotes AS (
    SELECT * FROM timed
    WHERE seller_id IS NOT NULL AND product_id IS NOT NULL AND usable_price IS NOT NULL
)"""

OFFER_PRICE_HISTORY_SQL = f"""
WITH {STORED_EVENTS_CTE}, {_QUOTES}, marked AS (
    SELECT *, price IS DISTINCT FROM lag(price)
                  OVER (PARTITION BY seller_id, product_id ORDER BY event_time, file_id) AS changed
    FROM quotes
), numbered AS (
    SELECT *, CAST(sum(if(changed, 1, 0))
                  OVER (PARTITION BY seller_id, product_id ORDER BY event_time, file_id)
              AS BIGINT) AS version
    FROM marked
)
SELECT seller_id, product_id, version, price, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY seller_id, product_id ORDER BY version) AS valid_to,
       count(*) AS n_events
FROM numbered GROUP BY seller_id, product_id, version, price"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag events priced far from the category median, which may indicate typos or bait pricing."""
    events = read_stored_events(spark, data_dir)
    return pricing.price_outliers(
        events.select("file_id", "product_id", "product_cat", "price")
    )


PRICE_OUTLIERS_SQL = """
WITH priced AS (
    SELECT file_id, product_id, product_cat, price FROM market_events
    WHERE price > 0 AND isfinite(price)
), medians AS (
    SELECT product_cat, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_cat
)
SELECT *, CASE WHEN price > 10 * median_price THEN 'high'
               WHEN 10 * price < median_price THEN 'low' END AS direction
FROM priced JOIN medians USING (product_cat) WHERE direction IS NOT NULL"""


def price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price drops on offers that a user liked or intended to buy but never purchased."""
    return pricing.find_price_drops(read_stored_events(spark, data_dir))


PRICE_DROP_ALERTS_SQL = f"""
WITH {STORED_EVENTS_CTE}, {_QUOTES}, latest AS (
    SELECT seller_id, product_id, last(price ORDER BY event_time, file_id) AS current_price
    FROM quotes GROUP BY ALL
), seen AS (
    SELECT user_id, seller_id, product_id, last(price ORDER BY event_time, file_id) AS seen_price
    FROM quotes WHERE user_id IS NOT NULL AND action_type IN ('AIME', 'VOUT') GROUP BY ALL
)
SELECT seen.*, current_price
FROM seen JOIN latest USING (seller_id, product_id)
ANTI JOIN (FROM market_events WHERE action_type = 'ACHAT') USING (user_id, product_id)
WHERE current_price < seen_price"""
