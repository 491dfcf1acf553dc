WITH stocked AS (
    SELECT * FROM products JOIN categories USING (category_id) WHERE category_name IS NOT NULL
)
SELECT category_name, false AS is_total,
       coalesce(sum(units_in_stock), 0)::BIGINT AS units_in_stock,
       coalesce(sum(units_on_order), 0)::BIGINT AS units_on_order
FROM stocked GROUP BY category_name
UNION ALL
SELECT 'Total', true,
       coalesce(sum(units_in_stock), 0)::BIGINT AS units_in_stock,
       coalesce(sum(units_on_order), 0)::BIGINT AS units_on_order
FROM stocked
