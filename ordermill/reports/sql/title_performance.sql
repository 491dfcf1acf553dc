WITH report AS (
    SELECT employee_title, false AS is_total,
           count(DISTINCT order_id) AS orders,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(gross_revenue), 0) AS gross_revenue,
           coalesce(sum(discount_amount), 0) AS discount_amount,
           coalesce(sum(net_revenue), 0) AS net_revenue
    FROM dated_lines WHERE employee_title IS NOT NULL GROUP BY employee_title
)
SELECT * FROM report
UNION ALL
SELECT 'Total', true,
       coalesce(sum(orders), 0)::BIGINT AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(gross_revenue), 0) AS gross_revenue,
       coalesce(sum(discount_amount), 0) AS discount_amount,
       coalesce(sum(net_revenue), 0) AS net_revenue
FROM report
