WITH stale AS (
    SELECT line.*, order_date, shipped_date, customer_id, employee_id, ship_via
    FROM warehouse_details line JOIN warehouse_orders USING (order_id)
), fresh AS (
    SELECT line.*, order_date, shipped_date, customer_id, employee_id, ship_via
    FROM order_details line JOIN order_headers USING (order_id)
), copies AS (
    SELECT * EXCLUDE (is_fresh), count(*) FILTER (NOT is_fresh) AS stale_copies,
           count(*) FILTER (is_fresh) AS fresh_copies
    FROM (SELECT *, false AS is_fresh FROM stale UNION ALL SELECT *, true FROM fresh)
    GROUP BY ALL
)
SELECT coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS month,
       CASE WHEN sum(stale_copies) = 0 THEN 'added'
            WHEN sum(fresh_copies) = 0 THEN 'removed'
            WHEN bool_and(stale_copies = fresh_copies) THEN 'kept'
            ELSE 'rewritten' END AS action,
       sum(stale_copies)::BIGINT AS lines_before,
       sum(fresh_copies)::BIGINT AS lines_after
FROM copies
GROUP BY 1
