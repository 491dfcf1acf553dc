WITH differing AS (
    (SELECT * FROM order_details EXCEPT ALL SELECT * FROM warehouse_details)
    UNION ALL
    (SELECT * FROM warehouse_details EXCEPT ALL SELECT * FROM order_details)
)
SELECT order_id,
       (SELECT count(*) FROM warehouse_details WHERE order_id = repaired.order_id) AS lines_before,
       (SELECT count(*) FROM order_details WHERE order_id = repaired.order_id) AS lines_after
FROM (SELECT DISTINCT order_id FROM differing) repaired
