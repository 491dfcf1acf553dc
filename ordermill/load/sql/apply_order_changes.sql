WITH latest AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id FROM order_headers ANTI JOIN latest USING (order_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, change_type), change_id
FROM latest WHERE change_type != 'D'
