WITH choices AS (
    SELECT DISTINCT filter_name, value
    FROM all_lines UNPIVOT (value FOR filter_name IN (
        category_name AS category, product_name AS product, customer_country AS country,
        employee_name AS employee))
)
SELECT filter_name,
       (row_number() OVER (PARTITION BY filter_name ORDER BY value))::INTEGER AS position, value
FROM choices
UNION ALL SELECT 'min_date', 1, min(order_date)::VARCHAR FROM all_lines
UNION ALL SELECT 'max_date', 1, max(order_date)::VARCHAR FROM all_lines
