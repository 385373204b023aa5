"""Common table expressions shared by the jobs' SQL queries (DuckDB dialect)."""

# Parses the "timestamp" column to a UTC timestamp; null if the string is invalid.
EVENT_TIME_SQL = r"""
CASE WHEN "timestamp" NOT LIKE '0000%' AND regexp_full_match("timestamp",
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        || '(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?')
    THEN TRY_CAST(regexp_extract("timestamp", '^.{19}(\.\d+)?') AS TIMESTAMP) - to_minutes(coalesce(
        CASE left(right("timestamp", 6), 1) WHEN '+' THEN 1 WHEN '-' THEN -1 END
        * (60 * TRY_CAST(left(right("timestamp", 5), 2) AS INT)
           + TRY_CAST(right("timestamp", 2) AS INT)), 0))
END"""

# Stored events with their parsed event time and validated price (null unless finite and positive).
STORED_EVENTS_CTE = f"""
stored AS (
    SELECT *, {EVENT_TIME_SQL} AS event_time,
           CASE WHEN price > 0 AND isfinite(price) THEN price END AS usable_price
    FROM market_events
), timed AS (
    SELECT *, CAST(event_time AS DATE) AS event_date,
           time_bucket(INTERVAL 30 SECOND, event_time) AS window_start
    FROM stored WHERE event_time IS NOT NULL
)"""

# One row per event in the landing files; a malformed line yields one row with a null record.
LANDED_EVENTS_CTE = rf"""
file_lines AS (
    SELECT file_name, unnest(regexp_split_to_array(content, '\r\n?|\n')) AS line FROM event_files
), documents AS (
    SELECT file_name, TRY_CAST(line AS JSON) AS document
    FROM file_lines WHERE regexp_matches(line, '\S')
), records AS (
    SELECT file_name, unnest(CASE
        WHEN json_type(document) = 'OBJECT' THEN [document]
        WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
            THEN json_extract(document, '$[*]')
        ELSE [CAST(NULL AS JSON)] END) AS record
    FROM documents
), decoded AS (
    SELECT file_name, record,
           json_extract_string(record, '$.timestamp') AS "timestamp",
           json_extract_string(record, '$.user_id') AS user_id,
           json_extract_string(record, '$.user_city') AS user_city,
           json_extract_string(record, '$.product_id') AS product_id,
           json_extract_string(record, '$.product_cat') AS product_cat,
           json_extract_string(record, '$.seller_id') AS seller_id,
           json_extract_string(record, '$.action_type') AS action_type,
           CASE WHEN json_type(record, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract(record, '$.price') AS DOUBLE) END AS price
    FROM records
), landed AS (
    SELECT *, {EVENT_TIME_SQL} AS event_time FROM decoded
)"""

# The graph built from the stored events: three vertex rows and two edges per event.
EVENT_GRAPH_CTE = """
mentions AS (
    SELECT user_id AS id, 'USER' AS type FROM market_events
    UNION ALL SELECT product_id, 'PRODUCT' FROM market_events
    UNION ALL SELECT seller_id, 'SELLER' FROM market_events
), event_edges AS (
    SELECT user_id AS src, product_id AS dst, action_type AS relationship FROM market_events
    UNION ALL SELECT seller_id, product_id, 'PROPOSE' FROM market_events
)"""

# Aggregate expression that picks an id's primary type by precedence: USER, PRODUCT, SELLER.
PRIMARY_TYPE_SQL = """
CASE WHEN bool_or(type = 'USER') THEN 'USER' WHEN bool_or(type = 'PRODUCT') THEN 'PRODUCT'
     WHEN bool_or(type = 'SELLER') THEN 'SELLER' ELSE min(type) END"""

# The history's vertex ids with their primary type, and its edge endpoints with their degrees.
HISTORY_CTE = f"""
typed AS (
    SELECT id, {PRIMARY_TYPE_SQL} AS type, count(DISTINCT type) AS n_types
    FROM vertex_history GROUP BY id
), ends AS (
    SELECT batch_id, src AS id, false AS inward FROM edge_history
    UNION ALL SELECT batch_id, dst, true FROM edge_history
), degrees AS (
    SELECT id, count(*) FILTER (inward) AS in_degree, count(*) FILTER (NOT inward) AS out_degree,
           count(*) AS degree
    FROM ends GROUP BY id
)"""

# The history as a simple undirected graph, with each edge listed in both directions.
NEIGHBOURS_CTE = """
links AS MATERIALIZED (
    SELECT src AS id, dst AS neighbour FROM edge_history WHERE src <> dst
    UNION SELECT dst, src FROM edge_history WHERE src <> dst
), vertices AS MATERIALIZED (
    SELECT id, count(*) AS n_neighbours FROM links GROUP BY id
)"""

# Records parsed from the archive's valid part files, as (kind, id, dst, label).
ARCHIVE_CTE = r"""
parts AS (
    SELECT file_path, file_path LIKE 'edges/%' AS is_edges, '("(?:[^"]|"")*"|[^",]*)' AS field,
           regexp_split_to_array(content, '\r?\n') AS lines
    FROM history_files WHERE regexp_full_match(file_path, '(vertices|edges)/part-[^/]*\.csv')
), part_lines AS (
    SELECT file_path, is_edges, unnest(list_slice(lines, 2, len(lines))) AS line,
           '^' || field || repeat('(?:,' || field || ')?', if(is_edges, 2, 1)) || '()$' AS shape
    FROM parts WHERE lines[1] = if(is_edges, 'src,dst,relationship', 'id,type')
), raw_fields AS (
    SELECT is_edges, [regexp_extract(line, shape, 1), regexp_extract(line, shape, 2),
                      regexp_extract(line, shape, 3)] AS raw
    FROM part_lines WHERE line <> ''
    QUALIFY bool_and(regexp_matches(line, shape)) OVER (PARTITION BY file_path)
), fields AS (
    SELECT is_edges,
           [nullif(if(f LIKE '"%', replace(substr(f, 2, length(f) - 2), '""', '"'), f), '')
            FOR f IN raw] AS field
    FROM raw_fields
), archived AS (
    SELECT if(is_edges, 'edge', 'vertex') AS kind, field[1] AS id,
           if(is_edges, field[2], NULL) AS dst, if(is_edges, field[3], field[2]) AS label
    FROM fields
)"""
