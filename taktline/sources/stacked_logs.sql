SELECT 'conveyor_requests' AS source_table, request_id AS source_id, line_id,
       date_trunc('second', code_timestamp) AS event_time, logged_at
FROM conveyor_requests
UNION ALL
SELECT 'product_scans', scan_id, line_id, date_trunc('second', scanner_timestamp), logged_at
FROM product_scans
UNION ALL
SELECT 'equipment_records', record_id, line_id, event_time, logged_at FROM ${decoded_readings}
