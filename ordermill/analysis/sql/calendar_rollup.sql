WITH filed AS (
    SELECT date_role, order_id, net_revenue, year(date)::INTEGER AS year,
           quarter(date)::INTEGER AS quarter, month(date)::INTEGER AS month,
           day(date)::INTEGER AS day
    FROM dated_lines UNPIVOT (date FOR date_role IN (
        order_date AS "order", shipped_date AS shipped, hire_date AS hire))
)
SELECT date_role,
       CASE grouping(quarter, month, day)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' ELSE 'year' END AS level,
       year, quarter, month, day,
       count(DISTINCT order_id) AS orders, coalesce(sum(net_revenue), 0) AS net_revenue
FROM filed
GROUP BY date_role, year, ROLLUP (quarter, month, day)
