WITH chosen AS (SELECT * FROM all_lines WHERE order_date BETWEEN '1996-10-11' AND '1997-12-27')
SELECT 'kpi' AS report, 'All' AS label,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(gross_revenue), 0) AS gross_revenue,
       coalesce(sum(discount_amount), 0) AS discount_amount,
       coalesce(sum(net_revenue), 0) AS net_revenue,
       coalesce(avg(days_to_ship), 0) AS avg_days_to_ship
FROM chosen
UNION ALL BY NAME
SELECT 'country' AS report, customer_country AS label, coalesce(sum(net_revenue), 0) AS net_revenue
FROM chosen WHERE label IS NOT NULL GROUP BY label
UNION ALL BY NAME
SELECT 'month' AS report, strftime(order_date, '%Y-%m') AS label,
       count(DISTINCT order_id) AS orders, coalesce(sum(gross_revenue), 0) AS gross_revenue
FROM chosen GROUP BY label
UNION ALL BY NAME
SELECT 'shipper' AS report, shipping_company AS label, avg(days_to_ship) AS avg_days_to_ship
FROM chosen WHERE label IS NOT NULL GROUP BY label
