SELECT CASE grouping(category_name, product_name)
           WHEN 0 THEN 'product' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category_name, product_name,
       coalesce(sum(units_in_stock), 0)::BIGINT AS units_in_stock,
       coalesce(sum(units_on_order), 0)::BIGINT AS units_on_order
FROM products JOIN categories USING (category_id)
WHERE category_name IS NOT NULL AND product_name IS NOT NULL
GROUP BY ROLLUP (category_name, product_name)
HAVING count(*) > 0
