SELECT product_code,
       row_number() OVER (
           PARTITION BY product_code ORDER BY total_seconds DESC, timestamp_conveyor, line_id
       )::INT AS slow_rank,
       coalesce(code_description, 'NO DESCRIPTION') AS code_description,
       line_id, timestamp_conveyor, operator_code, order_id, total_seconds
FROM ${cycles} LEFT JOIN product_catalog USING (product_code)
WHERE process_end IS NOT NULL AND product_code IS NOT NULL
QUALIFY slow_rank <= 5
