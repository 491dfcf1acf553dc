SELECT line.*,
       header.order_date, header.shipped_date, header.customer_id, header.employee_id,
       header.ship_via,
       customer.company_name AS customer_company,
       customer.contact_name AS customer_contact,
       customer.contact_title AS customer_title,
       customer.city AS customer_city,
       customer.country AS customer_country,
       employee.last_name AS employee_last_name,
       employee.first_name AS employee_name,
       employee.title AS employee_title,
       employee.hire_date,
       employee.city AS employee_city,
       shipper.company_name AS shipping_company,
       product.product_name, product.category_id, category.category_name,
       line.unit_price * line.quantity AS gross_revenue,
       gross_revenue * line.discount AS discount_amount,
       gross_revenue - discount_amount AS net_revenue,
       (header.shipped_date - header.order_date)::INTEGER AS days_to_ship
FROM order_details line
JOIN order_headers header USING (order_id)
LEFT JOIN customers customer USING (customer_id)
LEFT JOIN employees employee USING (employee_id)
LEFT JOIN shippers shipper ON shipper.shipper_id = header.ship_via
LEFT JOIN products product USING (product_id)
LEFT JOIN categories category USING (category_id)
