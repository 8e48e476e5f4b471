-- Reads "pass" and "cursors" as pass_facts does. Its rows, and one for each request that is taken.
SELECT line_id, timestamp_conveyor, code_timestamp, timestamp_equipment, true AS is_matched
FROM ${pass_facts}
UNION ALL
SELECT DISTINCT line_id, date_trunc('second', code_timestamp), NULL, NULL, false
FROM conveyor_requests LEFT JOIN cursors USING (line_id)
WHERE logged_at < (FROM pass) AND code_timestamp >= coalesce(cursor_time, '-infinity')
