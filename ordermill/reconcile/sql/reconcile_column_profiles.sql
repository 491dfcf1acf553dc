WITH headers AS (
    SELECT true AS in_source, COLUMNS(*)::VARCHAR FROM order_headers
    UNION ALL SELECT false, COLUMNS(*)::VARCHAR FROM warehouse_orders
), details AS (
    SELECT true AS in_source, COLUMNS(*)::VARCHAR FROM order_details
    UNION ALL SELECT false, COLUMNS(*)::VARCHAR FROM warehouse_details
), cells AS (
    SELECT 'order_headers' AS table_name, *
    FROM headers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (in_source))))
    UNION ALL
    SELECT 'order_details', *
    FROM details UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (in_source))))
), profiles AS (
    SELECT table_name, column_name,
           count(*) FILTER (in_source AND value IS NULL) AS source_nulls,
           count(*) FILTER (NOT in_source AND value IS NULL) AS target_nulls,
           count(DISTINCT value) FILTER (in_source) AS source_distinct,
           count(DISTINCT value) FILTER (NOT in_source) AS target_distinct,
           (sum(if(in_source, chars, 0)) FILTER (is_text))::BIGINT AS source_chars,
           (sum(if(in_source, 0, chars)) FILTER (is_text))::BIGINT AS target_chars
    FROM (SELECT *, coalesce(length(value), 0) AS chars,
                 column_name = 'customer_id'
                 OR (starts_with(column_name, 'ship_') AND column_name != 'ship_via') AS is_text
          FROM cells)
    GROUP BY ALL
)
SELECT *, if(source_nulls = target_nulls AND source_distinct = target_distinct
             AND source_chars IS NOT DISTINCT FROM target_chars, 'OK', 'MISMATCH') AS status
FROM profiles
