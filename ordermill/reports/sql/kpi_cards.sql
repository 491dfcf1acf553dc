WITH cards AS (
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS position,
           unnest(['Sum of Gross Revenue', 'Sum of Discount ($)', 'Sum of Net Revenue', 'Orders',
                   'Sum of Quantity', 'Avg Days to Ship']) AS metric,
           unnest([sum(gross_revenue), sum(discount_amount), sum(net_revenue),
                   count(DISTINCT order_id), sum(quantity), avg(days_to_ship)]) AS figure
    FROM dated_lines
)
SELECT position, metric, coalesce(figure, 0) AS value,
       CASE WHEN position = 4 THEN format('{:,}', value::BIGINT)
            WHEN position = 6 THEN printf('%.2f', value)
            WHEN value >= 1e6 THEN printf('%.1fM', value / 1e6)
            WHEN value >= 1e3 THEN printf('%.1fK', value / 1e3)
            ELSE printf('%.0f', value) END AS label
FROM cards
