WITH amounts AS (
    SELECT side, coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS month, order_id, quantity,
           (unit_price * quantity)::DECIMAL(30, 8) AS gross,
           (unit_price * quantity * discount)::DECIMAL(30, 8) AS rebate
    FROM (SELECT 'source' AS side, * FROM order_details LEFT JOIN order_headers USING (order_id)
          UNION ALL
          SELECT 'target', * FROM warehouse_details JOIN warehouse_orders USING (order_id))
), totals AS (
    SELECT side, month,
           unnest(['Gross Revenue', 'Discount', 'Net Revenue', 'Orders', 'Quantity']) AS metric,
           unnest([sum(gross), sum(rebate), sum(gross - rebate), count(DISTINCT order_id),
                   sum(quantity)::BIGINT]) AS value
    FROM amounts GROUP BY side, month
), paired AS (
    SELECT month, metric, coalesce(max(value) FILTER (side = 'source'), 0) AS ours,
           coalesce(max(value) FILTER (side = 'target'), 0) AS theirs
    FROM totals GROUP BY ALL
)
SELECT month, metric, ours::DOUBLE AS source_value, theirs::DOUBLE AS target_value,
       if(abs(ours - theirs) < 0.01, 'OK', 'MISMATCH') AS status
FROM paired
