SELECT filter_id,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(gross_revenue), 0) AS gross_revenue,
       coalesce(sum(discount_amount), 0) AS discount_amount,
       coalesce(sum(net_revenue), 0) AS net_revenue,
       coalesce(avg(days_to_ship), 0) AS avg_days_to_ship
FROM report_filters
LEFT JOIN all_lines
  ON (category = 'All' OR category = category_name)
 AND (product = 'All' OR product = product_name)
 AND (country = 'All' OR country = customer_country)
 AND (city = 'All' OR city = customer_city)
 AND (title = 'All' OR title = employee_title)
 AND (employee = 'All' OR employee = employee_name)
 AND ((start_date IS NULL) != (end_date IS NULL)
      OR order_date BETWEEN coalesce(start_date, order_date) AND coalesce(end_date, order_date))
GROUP BY filter_id
