SELECT (row_number() OVER (ORDER BY avg(days_to_ship) NULLS LAST, shipping_company))::INTEGER
           AS position,
       shipping_company, avg(days_to_ship) AS avg_days_to_ship
FROM dated_lines WHERE shipping_company IS NOT NULL GROUP BY shipping_company
