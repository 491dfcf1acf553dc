WITH sold AS (
    SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS quantity, products.unit_price
    FROM products LEFT JOIN dated_lines USING (product_id) GROUP BY ALL
)
SELECT product_id, quantity,
       CASE WHEN quantity >= 1e6 THEN printf('%.1fM', quantity / 1e6)
            WHEN quantity >= 1e3 THEN printf('%.1fK', quantity / 1e3)
            ELSE quantity::VARCHAR END AS quantity_label,
       unit_price,
       CASE WHEN unit_price >= 1e6 THEN printf('$%.1fM', unit_price / 1e6)
            WHEN unit_price >= 1e3 THEN printf('$%.1fK', unit_price / 1e3)
            ELSE printf('$%.0f', unit_price) END AS price_label
FROM sold
