SELECT order_id, product_id, unit_price, quantity, discount, order_date, customer_id, employee_id,
       net_revenue
FROM all_lines
WHERE category_name = 'Hot Drinks' AND product_name = 'Orvane Amber Tea'
  AND customer_country = 'Veldoria' AND employee_name = 'Ilvane'
  AND order_date BETWEEN '1996-10-11' AND '1997-12-27'
