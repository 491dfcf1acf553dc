SELECT customer_country, coalesce(sum(net_revenue), 0) AS net_revenue
FROM dated_lines WHERE customer_country IS NOT NULL GROUP BY ALL
