SELECT min(days_to_ship) AS min_days, avg(days_to_ship) AS avg_days, max(days_to_ship) AS max_days
FROM dated_lines
