WITH counts AS (
    SELECT employee_name, count(DISTINCT order_id) AS orders
    FROM dated_lines WHERE employee_name IS NOT NULL GROUP BY ALL
)
SELECT 'top' AS side,
       (row_number() OVER (ORDER BY orders DESC, employee_name))::INTEGER AS position, *
FROM counts QUALIFY position <= 5
UNION ALL
SELECT 'bottom', (row_number() OVER (ORDER BY orders, employee_name))::INTEGER AS position, *
FROM counts QUALIFY position <= 5
