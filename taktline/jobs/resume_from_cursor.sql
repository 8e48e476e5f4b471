SELECT f.*
FROM ${correlate_events} f LEFT JOIN ${upsert_cursor_state} USING (line_id)
WHERE timestamp_conveyor >= coalesce(last_processed_time, TIMESTAMP '2024-03-04 00:00:00')
