WITH timed AS MATERIALIZED (
    SELECT DISTINCT *, date_sub('second', date_trunc('second', logged_at), event_time) AS ahead
    FROM ${stacked_logs}
    WHERE event_time IS NOT NULL
), middles AS (
    SELECT line_id, source_table, list_sort(list(ahead))[(count(*) + 1) // 2] AS ahead
    FROM timed
    GROUP BY ALL
), offsets AS (
    SELECT line_id, e.ahead - r.ahead AS controller_offset_seconds,
           s.ahead - r.ahead AS scanner_offset_seconds
    FROM (FROM middles WHERE source_table = 'conveyor_requests') r
    JOIN (FROM middles WHERE source_table = 'equipment_records') e USING (line_id)
    LEFT JOIN (FROM middles WHERE source_table = 'product_scans') s USING (line_id)
), corrected AS (
    SELECT *, event_time - to_seconds(controller_offset_seconds) AS true_time
    FROM timed JOIN offsets USING (line_id)
    WHERE source_table = 'equipment_records'
), windows AS ${request_windows}
SELECT c.line_id, controller_offset_seconds, scanner_offset_seconds, count(*) AS readings,
       count(*) FILTER (a.timestamp_conveyor IS DISTINCT FROM b.timestamp_conveyor)
           AS misplaced_readings
FROM corrected c
LEFT JOIN windows a
    ON a.line_id = c.line_id AND event_time > a.timestamp_conveyor AND event_time <= a.window_end
LEFT JOIN windows b
    ON b.line_id = c.line_id AND true_time > b.timestamp_conveyor AND true_time <= b.window_end
GROUP BY ALL
