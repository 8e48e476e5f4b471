WITH published AS MATERIALIZED (
    WITH conveyor_requests AS (FROM conveyor_requests WHERE logged_at < '2024-03-04 12:00:00'),
         product_scans AS (FROM product_scans WHERE logged_at < '2024-03-04 12:00:00'),
         equipment_records AS (FROM equipment_records WHERE logged_at < '2024-03-04 12:00:00')
    FROM ${full_processing_run}
)
FROM (
    SELECT unnest(['before', 'failed']) AS stage, * FROM published
    UNION ALL
    SELECT 'after', * FROM ${full_processing_run}
)
WHERE table_name <> 'combined_data'
