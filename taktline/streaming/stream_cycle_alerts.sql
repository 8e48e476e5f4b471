SELECT line_id, timestamp_conveyor, alert, product_code, operator_code, total_seconds
FROM (SELECT *, unnest(['overlong', 'interrupted']) AS alert FROM ${cycles})
JOIN ${request_windows} USING (line_id, timestamp_conveyor)
WHERE CASE alert
    WHEN 'overlong' THEN total_seconds > 1800
    ELSE next_conveyor IS NOT NULL AND side_b_end IS NULL AND process_end IS NULL
END
