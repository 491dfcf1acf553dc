SELECT category_name, discount, count(*) AS line_count,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(gross_revenue), 0) AS gross_revenue,
       coalesce(sum(discount_amount), 0) AS discount_amount,
       coalesce(sum(net_revenue), 0) AS net_revenue
FROM dated_lines WHERE category_name IS NOT NULL GROUP BY ALL
