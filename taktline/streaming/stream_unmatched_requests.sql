SELECT line_id, timestamp_conveyor, window_end
FROM ${request_windows} ANTI JOIN ${asof_first_scan} USING (line_id, timestamp_conveyor)
