WITH recent AS (
    SELECT product_id, sum(quantity) AS sold FROM dated_lines
    WHERE order_date > (SELECT max(order_date) - 90 FROM dated_lines)
    GROUP BY ALL
)
SELECT product_id, product_name, coalesce(sold, 0)::BIGINT AS recent_quantity,
       coalesce(units_in_stock, 0)::BIGINT + coalesce(units_on_order, 0) AS available_units,
       if(sold > 0, available_units * 90 / sold, NULL) AS days_of_cover,
       (available_units <= reorder_level AND discontinued IS DISTINCT FROM 1) IS TRUE
           AS needs_reorder
FROM products LEFT JOIN recent USING (product_id)
