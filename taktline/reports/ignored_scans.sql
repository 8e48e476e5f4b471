SELECT DISTINCT s.scan_id, s.line_id, scan_time,
       CASE WHEN scan_time IS NULL THEN 'no_time'
            WHEN w.scan_id IS NULL THEN 'no_window'
            ELSE 'not_first' END AS reason,
       timestamp_conveyor, w.scan_id AS matched_scan_id,
       CASE WHEN w.scan_id IS NOT NULL THEN s.product_code IS DISTINCT FROM w.product_code END
           AS product_differs,
       CASE WHEN w.scan_id IS NOT NULL THEN s.operator_id IS DISTINCT FROM w.operator_id END
           AS operator_differs
FROM (SELECT *, date_trunc('second', scanner_timestamp) AS scan_time FROM product_scans) s
LEFT JOIN ${matched_windows} w
    ON s.line_id = w.line_id AND scan_time > timestamp_conveyor AND scan_time <= window_end
WHERE s.scan_id IS DISTINCT FROM w.scan_id
