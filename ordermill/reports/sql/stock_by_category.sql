SELECT category_name, coalesce(sum(units_in_stock), 0)::BIGINT AS units_in_stock
FROM products JOIN categories USING (category_id) WHERE category_name IS NOT NULL GROUP BY ALL
