SELECT product_code, count(DISTINCT scan_id) AS scan_count, count(DISTINCT line_id) AS line_count,
       date_trunc('second', min(scanner_timestamp)) AS first_seen,
       date_trunc('second', max(scanner_timestamp)) AS last_seen
FROM product_scans ANTI JOIN product_catalog USING (product_code)
WHERE product_code IS NOT NULL
GROUP BY ALL
