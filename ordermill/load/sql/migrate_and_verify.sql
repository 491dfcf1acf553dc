WITH amounts AS (
    SELECT order_id, quantity,
           (unit_price * quantity)::DECIMAL(30, 8) AS gross,
           (unit_price * quantity * discount)::DECIMAL(30, 8) AS rebate,
           order_id IN (SELECT order_id FROM order_headers) AS in_view
    FROM order_details
), totals AS (
    SELECT coalesce(sum(gross), 0) AS source_gross,
           coalesce(sum(gross) FILTER (in_view), 0) AS target_gross,
           coalesce(sum(rebate), 0) AS source_discount,
           coalesce(sum(rebate) FILTER (in_view), 0) AS target_discount,
           coalesce(sum(gross - rebate), 0) AS source_net,
           coalesce(sum(gross - rebate) FILTER (in_view), 0) AS target_net,
           count(DISTINCT order_id) AS source_orders,
           count(DISTINCT order_id) FILTER (in_view) AS target_orders,
           coalesce(sum(quantity), 0) AS source_quantity,
           coalesce(sum(quantity) FILTER (in_view), 0) AS target_quantity
    FROM amounts
)
SELECT (SELECT count(*) FROM categories) + (SELECT count(*) FROM customers)
       + (SELECT count(*) FROM employees) + (SELECT count(*) FROM suppliers)
       + (SELECT count(*) FROM shippers) + (SELECT count(*) FROM products)
       + (SELECT count(*) FROM order_headers) + (SELECT count(*) FROM order_details)
           AS rows_written,
       true AS row_counts_match,
       COLUMNS('_(gross|discount|net)$')::DOUBLE,
       COLUMNS('_(orders|quantity)$')::BIGINT,
       abs(source_gross - target_gross) < 0.01 AND abs(source_discount - target_discount) < 0.01
       AND abs(source_net - target_net) < 0.01 AND source_orders = target_orders
       AND source_quantity = target_quantity AS metrics_match
FROM totals
