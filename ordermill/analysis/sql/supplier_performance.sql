SELECT supplier_id, company_name AS supplier_company, country AS supplier_country,
       count(DISTINCT dated_lines.product_id) AS products_sold,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(gross_revenue), 0) AS gross_revenue,
       coalesce(sum(discount_amount), 0) AS discount_amount,
       coalesce(sum(net_revenue), 0) AS net_revenue
FROM suppliers LEFT JOIN products USING (supplier_id) LEFT JOIN dated_lines USING (product_id)
GROUP BY ALL
