SELECT (row_number() OVER (ORDER BY net_revenue, employee_title))::INTEGER AS position, *
FROM (SELECT employee_title, coalesce(sum(net_revenue), 0) AS net_revenue
      FROM dated_lines WHERE employee_title IS NOT NULL GROUP BY ALL)
