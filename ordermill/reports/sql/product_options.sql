SELECT DISTINCT product_name FROM all_lines
WHERE category_name = 'Hot Drinks' AND product_name IS NOT NULL
