SELECT line_id, timestamp_conveyor,
       lead(timestamp_conveyor) OVER (PARTITION BY line_id ORDER BY timestamp_conveyor)
           AS next_conveyor,
       coalesce(next_conveyor, timestamp_conveyor + INTERVAL 10 MINUTE) AS window_end
FROM (
    SELECT DISTINCT line_id, date_trunc('second', code_timestamp) AS timestamp_conveyor
    FROM conveyor_requests
    WHERE code_timestamp IS NOT NULL
)
