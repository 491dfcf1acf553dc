SELECT category_name, customer_country, employee_title, order_year,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(gross_revenue), 0) AS gross_revenue,
       coalesce(sum(discount_amount), 0) AS discount_amount,
       coalesce(sum(net_revenue), 0) AS net_revenue,
       coalesce(avg(days_to_ship), 0) AS avg_days_to_ship
FROM (SELECT *, year(order_date)::INTEGER AS order_year FROM dated_lines)
GROUP BY CUBE (category_name, customer_country, employee_title, order_year)
HAVING count(*) > 0
   AND (grouping(category_name) = 1 OR category_name IS NOT NULL)
   AND (grouping(customer_country) = 1 OR customer_country IS NOT NULL)
   AND (grouping(employee_title) = 1 OR employee_title IS NOT NULL)
