WITH source_cells AS (
    FROM (SELECT order_id, COLUMNS(* EXCLUDE (order_id))::VARCHAR FROM order_headers)
    UNPIVOT INCLUDE NULLS (ours FOR name IN (COLUMNS(* EXCLUDE (order_id))))
), target_cells AS (
    FROM (SELECT order_id, COLUMNS(* EXCLUDE (order_id))::VARCHAR FROM warehouse_orders)
    UNPIVOT INCLUDE NULLS (theirs FOR name IN (COLUMNS(* EXCLUDE (order_id))))
), differing AS (
    SELECT order_id, list(name) AS names
    FROM source_cells JOIN target_cells USING (order_id, name)
    WHERE ours IS DISTINCT FROM theirs
    GROUP BY order_id
), stored AS (SELECT order_id, count(*) AS copies FROM warehouse_orders GROUP BY ALL)
SELECT order_id,
       CASE WHEN copies IS NULL THEN 'missing'
            WHEN source.order_id IS NULL THEN 'extra'
            WHEN copies > 1 THEN 'repeated'
            WHEN names IS NOT NULL THEN 'changed' END AS status,
       coalesce(copies, 0) AS target_rows,
       coalesce(array_to_string(list_filter(
           ['customer_id', 'employee_id', 'order_date', 'required_date', 'shipped_date',
            'ship_via', 'freight', 'ship_name', 'ship_address', 'ship_city', 'ship_region',
            'ship_postal_code', 'ship_country'],
           lambda name: list_contains(names, name)), ','), '') AS changed_columns
FROM order_headers source FULL JOIN stored USING (order_id) LEFT JOIN differing USING (order_id)
WHERE status IS NOT NULL
