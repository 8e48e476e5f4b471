SELECT line_id, timestamp_conveyor::DATE AS process_date, count(*) AS requests,
       count(scan_id) AS scanned, count(first_equipment) AS with_readings,
       count(side_a_end) AS side_a_done,
       count(side_b_end) FILTER (side_a_end IS NOT NULL) AS side_b_done,
       count(process_end) FILTER (side_a_end IS NOT NULL AND side_b_end IS NOT NULL) AS finished
FROM ${request_windows}
LEFT JOIN ${asof_first_scan} USING (line_id, timestamp_conveyor)
LEFT JOIN ${cycles} USING (line_id, timestamp_conveyor)
GROUP BY 1, 2
