SELECT *, (row_number() OVER (PARTITION BY filter_name, parent ORDER BY value))::INTEGER AS position
FROM (SELECT 'product' AS filter_name, category_name AS parent, product_name AS value FROM all_lines
      UNION SELECT 'city', customer_country, customer_city FROM all_lines
      UNION SELECT 'employee', employee_title, employee_name FROM all_lines)
WHERE parent IS NOT NULL AND value IS NOT NULL
