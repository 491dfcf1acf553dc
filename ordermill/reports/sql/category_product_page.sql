WITH chosen AS (SELECT * FROM dated_lines WHERE customer_country = 'Veldoria'),
counts AS (
    SELECT product_name AS label, count(DISTINCT order_id) AS orders
    FROM chosen WHERE label IS NOT NULL GROUP BY label
), performance AS (
    SELECT category_name AS label,
           count(DISTINCT order_id) AS orders,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(gross_revenue), 0) AS gross_revenue,
           coalesce(sum(discount_amount), 0) AS discount_amount,
           coalesce(sum(net_revenue), 0) AS net_revenue
    FROM chosen WHERE label IS NOT NULL GROUP BY label
), stock AS (
    SELECT category_name AS label,
           coalesce(sum(units_in_stock), 0)::BIGINT AS units_in_stock,
           coalesce(sum(units_on_order), 0)::BIGINT AS units_on_order
    FROM products JOIN categories USING (category_id) WHERE label IS NOT NULL GROUP BY label
)
SELECT * REPLACE (position::INTEGER AS position) FROM (
    SELECT 'top' AS report, row_number() OVER (ORDER BY orders DESC, label) AS position, *
    FROM counts QUALIFY position <= 5
    UNION ALL BY NAME
    SELECT 'bottom' AS report, row_number() OVER (ORDER BY orders, label) AS position, *
    FROM counts QUALIFY position <= 5
    UNION ALL BY NAME
    SELECT 'performance' AS report, row_number() OVER (ORDER BY label) AS position, *
    FROM performance
    UNION ALL BY NAME
    SELECT 'performance' AS report, count(*) + 1 AS position, 'Total' AS label,
           coalesce(sum(orders), 0)::BIGINT AS orders,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(gross_revenue), 0) AS gross_revenue,
           coalesce(sum(discount_amount), 0) AS discount_amount,
           coalesce(sum(net_revenue), 0) AS net_revenue
    FROM performance
    UNION ALL BY NAME
    SELECT 'stock' AS report, row_number() OVER (ORDER BY label) AS position, * FROM stock
    UNION ALL BY NAME
    SELECT 'stock' AS report, count(*) + 1 AS position, 'Total' AS label,
           coalesce(sum(units_in_stock), 0)::BIGINT AS units_in_stock,
           coalesce(sum(units_on_order), 0)::BIGINT AS units_on_order
    FROM stock
)
