WITH run_1 AS (
    WITH conveyor_requests AS (FROM conveyor_requests WHERE logged_at < '2024-03-04 12:00:00'),
         product_scans AS (FROM product_scans WHERE logged_at < '2024-03-04 12:00:00'),
         equipment_records AS (FROM equipment_records WHERE logged_at < '2024-03-04 12:00:00')
    SELECT *, 1 AS run FROM ${daily_statistics}
), run_2 AS (
    SELECT *, 2 AS run FROM ${daily_statistics} WHERE date >= DATE '2024-03-04'
)
SELECT * EXCLUDE (run), min(run) OVER versions AS created_run, run AS updated_run
FROM (FROM run_1 UNION ALL FROM run_2)
WINDOW versions AS (PARTITION BY date)
QUALIFY run = max(run) OVER versions
