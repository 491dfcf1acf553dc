WITH sizes AS (
    SELECT count(DISTINCT customer_country) AS countries,
           count(DISTINCT date_trunc('month', order_date)) AS months,
           count(DISTINCT shipping_company) AS carriers,
           count(DISTINCT product_name) AS sold,
           count(DISTINCT category_name) AS ranges,
           count(DISTINCT employee_name) AS staff,
           count(DISTINCT employee_title) AS titles,
           (SELECT count(DISTINCT category_name) FROM products JOIN categories USING (category_id))
               AS stocked
    FROM dated_lines
)
SELECT unnest([
    {page: 'overview', report: 'kpi', row_count: 1},
    {page: 'overview', report: 'country', row_count: countries},
    {page: 'overview', report: 'month', row_count: months},
    {page: 'overview', report: 'shipper', row_count: carriers},
    {page: 'category_product', report: 'top', row_count: least(sold, 5)},
    {page: 'category_product', report: 'bottom', row_count: least(sold, 5)},
    {page: 'category_product', report: 'performance', row_count: ranges + 1},
    {page: 'category_product', report: 'stock', row_count: stocked + 1},
    {page: 'employees', report: 'top', row_count: least(staff, 5)},
    {page: 'employees', report: 'bottom', row_count: least(staff, 5)},
    {page: 'employees', report: 'performance', row_count: titles + 1},
    {page: 'employees', report: 'waterfall', row_count: titles + 1},
    {page: 'employees', report: 'per_order', row_count: staff}
], recursive := true)
FROM sizes
