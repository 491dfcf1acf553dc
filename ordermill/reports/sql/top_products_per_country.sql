SELECT customer_country,
       (row_number() OVER (PARTITION BY customer_country
                           ORDER BY count(DISTINCT order_id) DESC, product_name))::INTEGER
           AS position,
       product_name, count(DISTINCT order_id) AS orders
FROM dated_lines
WHERE customer_country IS NOT NULL AND product_name IS NOT NULL
GROUP BY customer_country, product_name
QUALIFY position <= 5
