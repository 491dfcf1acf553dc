SELECT (row_number() OVER (ORDER BY net_revenue / orders DESC, employee_name))::INTEGER AS position,
       *, net_revenue / orders AS revenue_per_order
FROM (SELECT employee_name, count(DISTINCT order_id) AS orders,
             coalesce(sum(net_revenue), 0) AS net_revenue
      FROM dated_lines WHERE employee_name IS NOT NULL GROUP BY ALL)
