SELECT company_name AS shipping_company, strftime(order_date, '%Y-%m') AS month,
       count(*) AS orders,
       count(*) FILTER (shipped_date IS NULL) AS unshipped,
       count(*) FILTER (shipped_date <= required_date) AS on_time,
       count(*) FILTER (shipped_date > required_date) AS late,
       avg(shipped_date - required_date) FILTER (shipped_date > required_date) AS avg_days_late,
       coalesce(sum(freight), 0) AS freight
FROM order_headers JOIN shippers ON shipper_id = ship_via
WHERE company_name IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
