WITH RECURSIVE team(head, member) AS (
    SELECT employee_id, employee_id FROM employees
    UNION
    SELECT head, employee_id FROM team JOIN employees ON reports_to = member
)
SELECT head AS employee_id, count(DISTINCT member) AS team_size,
       count(DISTINCT order_id) FILTER (member = head) AS own_orders,
       count(DISTINCT order_id) AS team_orders,
       coalesce(sum(net_revenue), 0) AS team_net_revenue
FROM team LEFT JOIN dated_lines ON dated_lines.employee_id = member
GROUP BY head
