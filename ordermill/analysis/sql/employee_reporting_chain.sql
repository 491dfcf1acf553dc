WITH RECURSIVE walk(start_id, employee_id, reports_to) AS (
    SELECT employee_id, employee_id, reports_to FROM employees
    UNION
    SELECT start_id, manager.employee_id, manager.reports_to
    FROM walk JOIN employees manager ON manager.employee_id = walk.reports_to
), steps AS (
    SELECT walk.*, manager.employee_id IS NULL AS is_top
    FROM walk LEFT JOIN employees manager ON manager.employee_id = walk.reports_to
)
SELECT start_id AS employee_id,
       CASE WHEN bool_or(reports_to IS NULL) THEN 'rooted'
            WHEN bool_or(is_top) THEN 'broken' ELSE 'loop' END AS status,
       count(*)::INTEGER - 1 AS depth,
       max(steps.employee_id) FILTER (is_top) AS top_id
FROM steps GROUP BY start_id
