SELECT * EXCLUDE (in_source), count(*) FILTER (in_source) AS source_copies,
       count(*) FILTER (NOT in_source) AS target_copies
FROM (SELECT *, true AS in_source FROM order_details
      UNION ALL SELECT *, false FROM warehouse_details)
GROUP BY ALL
HAVING source_copies != target_copies
