WITH reached(stage, order_id, net_revenue) AS (
    SELECT 'raw', order_id, unit_price * quantity * (1 - discount) FROM order_details
    UNION ALL SELECT 'view', order_id, net_revenue FROM all_lines
    UNION ALL SELECT 'dated', order_id, net_revenue FROM dated_lines
    UNION ALL
    SELECT stage, order_id, net_revenue
    FROM dated_lines UNPIVOT (name FOR stage IN (
        customer_country AS country, employee_name AS employee, employee_title AS title,
        shipping_company AS shipper, product_name AS product, category_name AS category))
)
SELECT stage, count(order_id) AS line_count,
       (SELECT count(*) FROM order_details) - count(order_id) AS lines_lost,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(net_revenue), 0) AS net_revenue
FROM unnest(['raw', 'view', 'dated', 'country', 'employee', 'title', 'shipper', 'product',
             'category']) stages(stage)
LEFT JOIN reached USING (stage)
GROUP BY stage
