SELECT product_id, product_name, category_name, units_in_stock
FROM products LEFT JOIN categories USING (category_id)
WHERE NOT EXISTS (SELECT 1 FROM all_lines WHERE all_lines.product_id = products.product_id)
