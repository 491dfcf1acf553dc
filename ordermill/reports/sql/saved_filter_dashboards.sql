WITH selected AS (
    SELECT filter_id, all_lines.*
    FROM report_filters
    LEFT JOIN all_lines
      ON (category = 'All' OR category = category_name)
     AND (product = 'All' OR product = product_name)
     AND (country = 'All' OR country = customer_country)
     AND (city = 'All' OR city = customer_city)
     AND (title = 'All' OR title = employee_title)
     AND (employee = 'All' OR employee = employee_name)
     AND ((start_date IS NULL) != (end_date IS NULL)
          OR order_date BETWEEN coalesce(start_date, order_date) AND coalesce(end_date, order_date))
), grouped AS MATERIALIZED (
    SELECT filter_id, breakdown, label, false AS is_total,
           count(DISTINCT order_id) AS orders,
           coalesce(sum(COLUMNS('^(quantity|gross_revenue|discount_amount|net_revenue)$')), 0),
           avg(days_to_ship) AS avg_days_to_ship
    FROM (UNPIVOT (SELECT *, 'All' AS everything, strftime(order_date, '%Y-%m') AS month FROM selected)
          ON everything, customer_country, month, shipping_company, product_name, category_name,
             employee_name, employee_title
          INTO NAME breakdown VALUE label)
    GROUP BY filter_id, breakdown, label
), totalled AS (
    SELECT *, net_revenue / orders AS revenue_per_order FROM grouped
    UNION ALL BY NAME
    SELECT filter_id, breakdown, 'Total' AS label, true AS is_total,
           coalesce(sum(COLUMNS('^(orders|quantity|gross_revenue|discount_amount|net_revenue)$')), 0)
    FROM (SELECT filter_id, unnest(['category_name', 'employee_title']) AS breakdown
          FROM report_filters)
    LEFT JOIN grouped USING (filter_id, breakdown)
    GROUP BY filter_id, breakdown
), reports (page, report, breakdown) AS (
    VALUES ('overview', 'country', 'customer_country'), ('overview', 'month', 'month'),
           ('overview', 'shipper', 'shipping_company'),
           ('category_product', 'top', 'product_name'), ('category_product', 'bottom', 'product_name'),
           ('category_product', 'performance', 'category_name'),
           ('employees', 'top', 'employee_name'), ('employees', 'bottom', 'employee_name'),
           ('employees', 'performance', 'employee_title'), ('employees', 'waterfall', 'employee_title'),
           ('employees', 'per_order', 'employee_name')
), cards AS (
    SELECT filter_id, unnest([1, 2, 3, 4, 5, 6]) AS position,
           unnest(['Sum of Gross Revenue', 'Sum of Discount ($)', 'Sum of Net Revenue', 'Orders',
                   'Sum of Quantity', 'Avg Days to Ship']) AS label,
           unnest([gross_revenue, discount_amount, net_revenue, orders, quantity,
                   coalesce(avg_days_to_ship, 0)]) AS card_value
    FROM grouped WHERE breakdown = 'everything'
)
SELECT filter_id, page, report,
       (row_number() OVER (
           PARTITION BY filter_id, page, report
           ORDER BY is_total,
                    round(CASE report WHEN 'shipper' THEN avg_days_to_ship WHEN 'top' THEN -orders
                                      WHEN 'bottom' THEN orders WHEN 'waterfall' THEN net_revenue
                                      WHEN 'per_order' THEN -revenue_per_order END, 6) NULLS LAST,
                    label))::INTEGER AS position,
       label, NULL::DOUBLE AS card_value, NULL::VARCHAR AS card_text,
       if(report IN ('country', 'shipper', 'waterfall'), NULL, orders)::BIGINT AS orders,
       if(report = 'performance', quantity, NULL)::BIGINT AS quantity,
       if(report IN ('performance', 'month'), gross_revenue, NULL) AS gross_revenue,
       if(report = 'performance', discount_amount, NULL) AS discount_amount,
       if(report IN ('performance', 'country', 'waterfall', 'per_order'), net_revenue, NULL)
           AS net_revenue,
       if(report = 'shipper', avg_days_to_ship, NULL) AS avg_days_to_ship,
       if(report = 'per_order', revenue_per_order, NULL) AS revenue_per_order
FROM totalled JOIN reports USING (breakdown)
QUALIFY report NOT IN ('top', 'bottom') OR position <= 5
UNION ALL BY NAME
SELECT *, 'overview' AS page, 'kpi' AS report,
       CASE WHEN position = 4 THEN format('{:,}', card_value::BIGINT)
            WHEN position = 6 THEN printf('%.2f', card_value)
            WHEN card_value >= 1e6 THEN printf('%.1fM', card_value / 1e6)
            WHEN card_value >= 1e3 THEN printf('%.1fK', card_value / 1e3)
            ELSE printf('%.0f', card_value) END AS card_text
FROM cards
