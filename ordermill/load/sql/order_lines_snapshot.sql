SELECT coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS month,
       count(*) AS line_count,
       count(DISTINCT order_id) AS orders,
       count(customer_country || employee_name || shipping_company || category_name)
           AS complete_lines,
       coalesce(sum(net_revenue), 0) AS net_revenue
FROM all_lines
GROUP BY ALL
