SELECT line_id, timestamp_conveyor, window_end, count(DISTINCT timestamp_equipment) AS lost_readings
FROM ${request_windows}
ANTI JOIN ${asof_first_scan} USING (line_id, timestamp_conveyor)
LEFT JOIN ${interval_join_equipment} USING (line_id, timestamp_conveyor, window_end)
GROUP BY ALL
