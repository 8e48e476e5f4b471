-- Reads "pass", the moment before which rows are visible, and "cursors", where each line starts.
-- Matched windows without readings are kept, with a null equipment time, as they move the cursor.
WITH conveyor_requests AS (
    SELECT r.* FROM conveyor_requests r LEFT JOIN cursors USING (line_id)
    WHERE logged_at < (FROM pass) AND (cursor_time IS NULL OR code_timestamp >= cursor_time)
), product_scans AS (
    SELECT * FROM product_scans WHERE logged_at < (FROM pass)
), equipment_records AS (
    SELECT * FROM equipment_records WHERE logged_at < (FROM pass)
)
SELECT *
FROM (SELECT line_id, timestamp_conveyor FROM ${matched_windows})
LEFT JOIN ${correlate_events} USING (line_id, timestamp_conveyor)
