WITH load_1 AS (
    WITH conveyor_requests AS (FROM conveyor_requests WHERE logged_at < '2024-03-04 12:00:00'),
         product_scans AS (FROM product_scans WHERE logged_at < '2024-03-04 12:00:00'),
         equipment_records AS (FROM equipment_records WHERE logged_at < '2024-03-04 12:00:00')
    SELECT *, 1 AS first_load FROM ${correlate_events}
)
SELECT * FROM (FROM load_1 UNION ALL SELECT *, 2 FROM ${correlate_events})
QUALIFY row_number() OVER (
    PARTITION BY line_id, timestamp_conveyor, code_timestamp, timestamp_equipment
    ORDER BY first_load
) = 1
