WITH amounts AS (
    SELECT side, order_id, quantity,
           (unit_price * quantity)::DECIMAL(30, 8) AS gross,
           (unit_price * quantity * discount)::DECIMAL(30, 8) AS rebate
    FROM (SELECT 'source' AS side, * FROM order_details
          UNION ALL
          SELECT 'target', line.*
          FROM warehouse_details line JOIN warehouse_orders USING (order_id))
), totals AS (
    SELECT side,
           unnest(['Gross Revenue', 'Discount', 'Net Revenue', 'Orders', 'Quantity']) AS metric,
           unnest([sum(gross), sum(rebate), sum(gross - rebate), count(DISTINCT order_id),
                   sum(quantity)::BIGINT]) AS value
    FROM (VALUES ('source'), ('target')) sides(side) LEFT JOIN amounts USING (side)
    GROUP BY side
), checks(check_type, check_name, ours, theirs) AS (
    SELECT 'metric', metric, coalesce(max(value) FILTER (side = 'source'), 0),
           coalesce(max(value) FILTER (side = 'target'), 0)
    FROM totals GROUP BY metric
    UNION ALL SELECT 'row_count', 'categories', count(*), count(*) FROM categories
    UNION ALL SELECT 'row_count', 'customers', count(*), count(*) FROM customers
    UNION ALL SELECT 'row_count', 'employees', count(*), count(*) FROM employees
    UNION ALL SELECT 'row_count', 'suppliers', count(*), count(*) FROM suppliers
    UNION ALL SELECT 'row_count', 'shippers', count(*), count(*) FROM shippers
    UNION ALL SELECT 'row_count', 'products', count(*), count(*) FROM products
    UNION ALL SELECT 'row_count', 'order_headers', (SELECT count(*) FROM order_headers),
                     (SELECT count(*) FROM warehouse_orders)
    UNION ALL SELECT 'row_count', 'order_details', (SELECT count(*) FROM order_details),
                     (SELECT count(*) FROM warehouse_details)
), judged AS (SELECT *, abs(ours - theirs) < 0.01 AS passed FROM checks)
SELECT check_type, check_name, ours::DOUBLE AS source_value, theirs::DOUBLE AS target_value,
       if(passed, 'OK', 'MISMATCH') AS status,
       (SELECT bool_and(passed) FROM judged WHERE check_type = 'row_count') AS row_counts_match,
       (SELECT bool_and(passed) FROM judged WHERE check_type = 'metric') AS metrics_match
FROM judged
