WITH chosen AS (SELECT * FROM dated_lines WHERE category_name = 'Hot Drinks'),
staff AS (
    SELECT employee_name AS label, count(DISTINCT order_id) AS orders,
           coalesce(sum(net_revenue), 0) AS net_revenue
    FROM chosen WHERE label IS NOT NULL GROUP BY label
), titles AS (
    SELECT employee_title AS label,
           count(DISTINCT order_id) AS orders,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(gross_revenue), 0) AS gross_revenue,
           coalesce(sum(discount_amount), 0) AS discount_amount,
           coalesce(sum(net_revenue), 0) AS net_revenue
    FROM chosen WHERE label IS NOT NULL GROUP BY label
), total AS (
    SELECT count(*) + 1 AS position, 'Total' AS label,
           coalesce(sum(orders), 0)::BIGINT AS orders,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(gross_revenue), 0) AS gross_revenue,
           coalesce(sum(discount_amount), 0) AS discount_amount,
           coalesce(sum(net_revenue), 0) AS net_revenue
    FROM titles
)
SELECT * REPLACE (position::INTEGER AS position) FROM (
    SELECT 'top' AS report, row_number() OVER (ORDER BY orders DESC, label) AS position,
           label, orders
    FROM staff QUALIFY position <= 5
    UNION ALL BY NAME
    SELECT 'bottom' AS report, row_number() OVER (ORDER BY orders, label) AS position,
           label, orders
    FROM staff QUALIFY position <= 5
    UNION ALL BY NAME
    SELECT 'performance' AS report, row_number() OVER (ORDER BY label) AS position, * FROM titles
    UNION ALL BY NAME
    SELECT 'performance' AS report, * FROM total
    UNION ALL BY NAME
    SELECT 'waterfall' AS report, label, net_revenue,
           row_number() OVER (ORDER BY net_revenue, label) AS position
    FROM titles
    UNION ALL BY NAME
    SELECT 'waterfall' AS report, position, label, net_revenue FROM total
    UNION ALL BY NAME
    SELECT 'per_order' AS report, *, net_revenue / orders AS revenue_per_order,
           row_number() OVER (ORDER BY net_revenue / orders DESC, label) AS position
    FROM staff
)
