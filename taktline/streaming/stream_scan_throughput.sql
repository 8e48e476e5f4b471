SELECT line_id, span_start, span_start + INTERVAL 1 HOUR AS span_end,
       count(DISTINCT scan_id) AS scan_count,
       count(DISTINCT scan_id) FILTER (c.product_code IS NULL) AS unknown_scans
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, scanner_timestamp)
        - to_minutes(unnest([0, 15, 30, 45])) AS span_start
    FROM product_scans
    WHERE scanner_timestamp IS NOT NULL
)
LEFT JOIN product_catalog c USING (product_code)
GROUP BY line_id, span_start
