WITH placed AS (
    SELECT company_name, order_id, order_date, shipped_date, sum(quantity) AS quantity
    FROM order_headers JOIN shippers ON shipper_id = ship_via
    LEFT JOIN order_details USING (order_id)
    WHERE company_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT company_name AS shipping_company,
           unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)
                   FROM placed))::DATE AS backlog_date
    FROM (SELECT DISTINCT company_name FROM placed)
)
SELECT shipping_company, backlog_date, count(order_id) AS open_orders,
       coalesce(sum(quantity), 0)::BIGINT AS open_quantity
FROM grid
LEFT JOIN placed ON company_name = shipping_company AND order_date <= backlog_date
                AND coalesce(shipped_date, 'infinity') > backlog_date
GROUP BY ALL
