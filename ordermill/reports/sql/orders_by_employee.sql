SELECT employee_name, count(DISTINCT order_id) AS orders
FROM dated_lines WHERE employee_name IS NOT NULL GROUP BY ALL
