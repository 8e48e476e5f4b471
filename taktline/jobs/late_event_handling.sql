WITH cursors AS (
    WITH conveyor_requests AS (FROM conveyor_requests WHERE logged_at < '2024-03-04 12:00:00'),
         product_scans AS (FROM product_scans WHERE logged_at < '2024-03-04 12:00:00')
    SELECT line_id, last_processed_time AS cursor_time FROM ${advance_cursor}
)
SELECT DISTINCT source_table, source_id, line_id, event_time, cursor_time,
       date_sub('second', event_time, cursor_time) AS seconds_behind
FROM ${stacked_logs} JOIN cursors USING (line_id)
WHERE logged_at >= '2024-03-04 12:00:00'
  AND if(source_table = 'conveyor_requests', event_time < cursor_time, event_time <= cursor_time)
