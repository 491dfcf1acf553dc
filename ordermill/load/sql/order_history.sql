WITH events AS (
    SELECT order_id, change_id, changed_at,
           CASE WHEN change_type IS DISTINCT FROM 'D' THEN struct_pack(
               customer_id, employee_id, order_date, required_date, shipped_date, ship_via, freight,
               ship_name, ship_address, ship_city, ship_region, ship_postal_code, ship_country
           ) END AS state
    FROM (SELECT DISTINCT * FROM order_changes UNION ALL BY NAME SELECT * FROM order_headers)
), effective AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
)
SELECT order_id, state.*, (count(state) OVER so_far)::INTEGER AS version, change_id,
       changed_at AS valid_from, lead(changed_at) OVER so_far AS valid_to,
       lead(order_id) OVER so_far IS NULL AS is_current
FROM effective
WINDOW so_far AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
QUALIFY state IS NOT NULL
