WITH stored AS (SELECT order_id, count(*) AS copies FROM warehouse_orders GROUP BY ALL),
     equal AS (SELECT * FROM order_headers INTERSECT SELECT * FROM warehouse_orders)
SELECT order_id, source.* EXCLUDE (order_id),
       CASE WHEN copies IS NULL THEN 'inserted'
            WHEN source.order_id IS NULL THEN 'deleted'
            WHEN copies = 1 AND order_id IN (SELECT order_id FROM equal) THEN 'unchanged'
            ELSE 'updated' END AS action
FROM order_headers source FULL JOIN stored USING (order_id)
