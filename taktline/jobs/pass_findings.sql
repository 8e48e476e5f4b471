-- Reads "pass", the moment before which rows are visible, and "cursors", where each line starts.
-- One row per request that the pass takes, with what it sees wrong.
WITH conveyor_requests AS (
    SELECT r.* FROM conveyor_requests r LEFT JOIN cursors USING (line_id)
    WHERE logged_at < (FROM pass) AND (cursor_time IS NULL OR code_timestamp >= cursor_time)
), product_scans AS (
    SELECT * FROM product_scans WHERE logged_at < (FROM pass)
), equipment_records AS (
    SELECT * FROM equipment_records WHERE logged_at < (FROM pass)
)
SELECT line_id, timestamp_conveyor, c.product_code, scan_id IS NULL AS no_scan,
       next_conveyor IS NOT NULL AND coalesce(side_b_end, process_end) IS NULL AS interrupted,
       total_seconds > 1800 AS overlong
FROM ${request_windows}
LEFT JOIN ${matched_windows} USING (line_id, timestamp_conveyor)
LEFT JOIN ${cycles} c USING (line_id, timestamp_conveyor)
