SELECT line_id, last_processed_time,
       count(*) FILTER (coalesce(timestamp_conveyor > last_processed_time, true))
           AS pending_requests,
       count(*) FILTER (timestamp_conveyor < last_processed_time AND scan_id IS NULL)
           AS skipped_requests
FROM (
    SELECT *, max(timestamp_conveyor) FILTER (scan_id IS NOT NULL) OVER (PARTITION BY line_id)
        AS last_processed_time
    FROM ${request_windows} LEFT JOIN ${asof_first_scan} USING (line_id, timestamp_conveyor)
)
GROUP BY ALL
