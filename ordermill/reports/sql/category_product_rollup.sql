SELECT CASE grouping(category_name, product_name)
           WHEN 0 THEN 'product' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category_name, product_name,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(gross_revenue), 0) AS gross_revenue,
       coalesce(sum(discount_amount), 0) AS discount_amount,
       coalesce(sum(net_revenue), 0) AS net_revenue
FROM dated_lines
WHERE category_name IS NOT NULL AND product_name IS NOT NULL
GROUP BY ROLLUP (category_name, product_name)
HAVING count(*) > 0
