SELECT order_id, customer_id, order_date,
       count(line.order_id) AS line_count,
       count(DISTINCT product_id) AS product_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(unit_price * quantity), 0) AS gross_revenue,
       coalesce(sum(unit_price * quantity * discount), 0) AS discount_amount,
       coalesce(sum(unit_price * quantity * (1 - discount)), 0) AS net_revenue,
       freight, (shipped_date - order_date)::INTEGER AS days_to_ship
FROM order_headers LEFT JOIN order_details line USING (order_id)
GROUP BY ALL
