SELECT table_name, n AS rows_read, n AS rows_written
FROM (SELECT 'categories' AS table_name, count(*) AS n FROM categories
      UNION ALL SELECT 'customers', count(*) FROM customers
      UNION ALL SELECT 'employees', count(*) FROM employees
      UNION ALL SELECT 'suppliers', count(*) FROM suppliers
      UNION ALL SELECT 'shippers', count(*) FROM shippers
      UNION ALL SELECT 'products', count(*) FROM products
      UNION ALL SELECT 'order_headers', count(*) FROM order_headers
      UNION ALL SELECT 'order_details', count(*) FROM order_details)
