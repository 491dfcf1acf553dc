SELECT product_name, count(DISTINCT order_id) AS orders
FROM dated_lines WHERE product_name IS NOT NULL GROUP BY ALL
