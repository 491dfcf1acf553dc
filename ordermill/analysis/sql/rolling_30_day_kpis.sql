WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS end_date
    FROM dated_lines
)
SELECT end_date, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS active_customers, coalesce(sum(net_revenue), 0) AS net_revenue
FROM calendar LEFT JOIN dated_lines ON order_date BETWEEN end_date - 29 AND end_date
GROUP BY end_date
