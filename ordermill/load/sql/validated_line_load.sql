SELECT CASE WHEN header.order_id IS NULL THEN 'no_order'
            WHEN order_date IS NULL THEN 'no_order_date'
            WHEN product.product_id IS NULL THEN 'no_product'
            WHEN line.unit_price * quantity * discount IS NULL THEN 'missing_amount'
            WHEN discount < 0 OR discount > 1 THEN 'bad_discount'
            ELSE 'accepted' END AS outcome,
       count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(line.unit_price * quantity), 0) AS gross_revenue
FROM order_details line
LEFT JOIN order_headers header USING (order_id)
LEFT JOIN products product USING (product_id)
GROUP BY 1
