SELECT line_id, process_date,
       total_seconds / avg(total_seconds) OVER (PARTITION BY product_code) AS ratio
FROM ${cycles}
WHERE process_end IS NOT NULL AND total_seconds BETWEEN 1 AND 1800 AND product_code IS NOT NULL
