SELECT w.line_id, timestamp_conveyor, window_end, code_timestamp,
       scan_id, product_code, operator_id, work_order
FROM ${request_windows} w
JOIN (SELECT *, date_trunc('second', scanner_timestamp) AS code_timestamp FROM product_scans) s
    ON s.line_id = w.line_id
    AND code_timestamp > timestamp_conveyor AND code_timestamp <= window_end
QUALIFY row_number() OVER (
    PARTITION BY w.line_id, timestamp_conveyor ORDER BY code_timestamp, scan_id
) = 1
