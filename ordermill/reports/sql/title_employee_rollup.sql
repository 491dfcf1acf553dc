SELECT CASE grouping(employee_title, employee_name)
           WHEN 0 THEN 'employee' WHEN 1 THEN 'title' ELSE 'total' END AS level,
       employee_title, employee_name,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(gross_revenue), 0) AS gross_revenue,
       coalesce(sum(discount_amount), 0) AS discount_amount,
       coalesce(sum(net_revenue), 0) AS net_revenue
FROM dated_lines
WHERE employee_title IS NOT NULL AND employee_name IS NOT NULL
GROUP BY ROLLUP (employee_title, employee_name)
HAVING count(*) > 0
