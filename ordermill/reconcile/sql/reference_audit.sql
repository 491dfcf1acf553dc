WITH links(table_name, column_name, parent_table, key) AS (
    SELECT 'order_details', 'order_id', 'order_headers', order_id::VARCHAR FROM order_details
    UNION ALL SELECT 'order_details', 'product_id', 'products', product_id FROM order_details
    UNION ALL SELECT 'order_headers', 'customer_id', 'customers', customer_id FROM order_headers
    UNION ALL SELECT 'order_headers', 'employee_id', 'employees', employee_id FROM order_headers
    UNION ALL SELECT 'order_headers', 'ship_via', 'shippers', ship_via FROM order_headers
    UNION ALL SELECT 'products', 'category_id', 'categories', category_id FROM products
    UNION ALL SELECT 'products', 'supplier_id', 'suppliers', supplier_id FROM products
    UNION ALL SELECT 'employees', 'reports_to', 'employees', reports_to FROM employees
), parents(parent_table, key) AS (
    SELECT 'order_headers', order_id::VARCHAR FROM order_headers
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'employees', employee_id FROM employees
    UNION ALL SELECT 'shippers', shipper_id FROM shippers
    UNION ALL SELECT 'categories', category_id FROM categories
    UNION ALL SELECT 'suppliers', supplier_id FROM suppliers
), sizes AS (SELECT parent_table, count(*) AS size FROM parents GROUP BY ALL)
SELECT table_name, column_name, parent_table,
       count(*) AS total_rows,
       count(*) - count(links.key) AS null_rows,
       count(links.key) FILTER (parents.key IS NULL) AS dangling_rows,
       count(DISTINCT links.key) FILTER (parents.key IS NULL) AS dangling_keys,
       coalesce(max(size), 0) - count(DISTINCT parents.key) AS unused_parents
FROM links LEFT JOIN parents USING (parent_table, key) LEFT JOIN sizes USING (parent_table)
GROUP BY 1, 2, 3
