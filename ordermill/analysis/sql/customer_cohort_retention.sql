WITH kept AS (
    SELECT *, date_trunc('month', order_date) AS month,
           min(date_trunc('month', order_date)) OVER (PARTITION BY customer_id) AS began
    FROM dated_lines SEMI JOIN customers USING (customer_id)
), calendar AS (
    SELECT began, size,
           unnest(generate_series(began, (SELECT max(month) FROM kept), INTERVAL 1 MONTH)) AS month
    FROM (SELECT began, count(DISTINCT customer_id) AS size FROM kept GROUP BY began)
)
SELECT strftime(began, '%Y-%m') AS cohort,
       datediff('month', began, month)::INTEGER AS months_since,
       size AS cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / size AS retention,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(net_revenue), 0) AS net_revenue
FROM calendar LEFT JOIN kept USING (began, month)
GROUP BY began, month, size
