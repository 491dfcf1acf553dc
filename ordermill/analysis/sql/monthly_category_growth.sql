WITH monthly AS (
    SELECT category_name, date_trunc('month', order_date) AS period, sum(net_revenue) AS revenue
    FROM dated_lines WHERE category_name IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT category_name,
           unnest((SELECT generate_series(min(period), max(period), INTERVAL 1 MONTH)
                   FROM monthly)) AS period
    FROM (SELECT DISTINCT category_name FROM monthly)
), series AS (
    SELECT category_name, period, coalesce(revenue, 0) AS net_revenue
    FROM grid LEFT JOIN monthly USING (category_name, period)
)
SELECT category_name, strftime(period, '%Y-%m') AS month, net_revenue,
       lag(net_revenue, 1) OVER (PARTITION BY category_name ORDER BY period) AS previous_month,
       lag(net_revenue, 12) OVER (PARTITION BY category_name ORDER BY period) AS previous_year,
       sum(net_revenue) OVER (PARTITION BY category_name, year(period) ORDER BY period)
           AS year_to_date
FROM series
