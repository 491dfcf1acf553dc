SELECT product_id, product_name, supplier_id, category_id, unit_price, units_in_stock,
       units_on_order, category_name, description AS category_description
FROM products LEFT JOIN categories USING (category_id)
