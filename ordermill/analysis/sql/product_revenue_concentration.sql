SELECT row_number() OVER ranking AS position, *,
       sum(net_revenue) OVER ranking AS running_revenue,
       running_revenue / nullif(sum(net_revenue) OVER (), 0) AS running_share
FROM (SELECT product_name, coalesce(sum(net_revenue), 0) AS net_revenue
      FROM dated_lines WHERE product_name IS NOT NULL GROUP BY ALL)
WINDOW ranking AS (ORDER BY round(net_revenue, 6) DESC, product_name)
