WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY timestamp_conveyor) AS place
    FROM ${request_windows}
)
SELECT line_id, lag(closed_at) OVER in_line AS stop_start, timestamp_conveyor AS stop_end,
       date_sub('second', stop_start, stop_end) AS stop_seconds,
       lag(process_end) OVER in_line IS NOT NULL AS previous_finished,
       lag(product_code) OVER in_line IS DISTINCT FROM product_code AS product_changed,
       place - lag(place) OVER in_line - 1 AS failed_requests
FROM ${cycles} JOIN numbered USING (line_id, timestamp_conveyor)
WINDOW in_line AS (PARTITION BY line_id ORDER BY timestamp_conveyor)
QUALIFY stop_seconds > 600
