WITH classified AS (
    SELECT r.line_id, CASE
        WHEN row_number() OVER (PARTITION BY record_id) > 1 THEN 'repeated'
        WHEN event_time IS NULL THEN 'untimed'
        WHEN w.line_id IS NULL THEN 'outside'
        WHEN scan_id IS NULL THEN 'unscanned'
        WHEN record_id > min(record_id) OVER (PARTITION BY r.line_id, event_time) THEN 'same_second'
        ELSE 'fact'
    END AS fate
    FROM ${decoded_readings} r
    LEFT JOIN (
        FROM ${request_windows} LEFT JOIN ${asof_first_scan} USING (line_id, timestamp_conveyor)
    ) w ON r.line_id = w.line_id AND event_time > timestamp_conveyor AND event_time <= window_end
)
SELECT line_id, count(*) AS rows_read,
       count(*) FILTER (fate = 'repeated') AS repeated_rows,
       count(*) FILTER (fate = 'untimed') AS untimed_rows,
       count(*) FILTER (fate = 'outside') AS outside_rows,
       count(*) FILTER (fate = 'unscanned') AS unscanned_rows,
       count(*) FILTER (fate = 'same_second') AS same_second_rows,
       count(*) FILTER (fate = 'fact') AS fact_rows
FROM classified
GROUP BY ALL
