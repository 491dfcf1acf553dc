WITH titles AS (
    SELECT employee_title, coalesce(sum(net_revenue), 0) AS net_revenue
    FROM dated_lines WHERE employee_title IS NOT NULL GROUP BY ALL
)
SELECT (row_number() OVER earlier)::INTEGER AS step, *,
       coalesce(sum(net_revenue) OVER earlier, 0) AS bar_start,
       bar_start + net_revenue AS bar_end, false AS is_total
FROM titles
WINDOW earlier AS (ORDER BY net_revenue, employee_title
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
UNION ALL
SELECT count(*)::INTEGER + 1, 'Total', coalesce(sum(net_revenue), 0), 0,
       coalesce(sum(net_revenue), 0), true
FROM titles
