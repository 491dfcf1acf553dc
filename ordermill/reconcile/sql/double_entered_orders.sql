WITH headers AS (
    SELECT order_id, list_sort(list(DISTINCT content)) AS header_rows
    FROM (SELECT order_id, struct_pack(*COLUMNS(* EXCLUDE (order_id))) AS content
          FROM warehouse_orders)
    GROUP BY order_id
), lines AS (
    SELECT order_id, list_sort(list((product_id, unit_price, quantity, discount))) AS line_rows,
           count(*) AS line_count,
           coalesce(sum(unit_price * quantity * (1 - discount)), 0) AS net_revenue
    FROM warehouse_details
    GROUP BY order_id
)
SELECT order_id, min(order_id) OVER alike AS original_id, count(*) OVER alike AS group_size,
       line_count, net_revenue
FROM headers JOIN lines USING (order_id)
WINDOW alike AS (PARTITION BY header_rows, line_rows)
QUALIFY order_id > original_id
