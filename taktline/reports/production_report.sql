SELECT CASE grouping(line_id, operator_code, product_code)
           WHEN 0 THEN 'detail' WHEN 3 THEN 'line' WHEN 5 THEN 'operator' WHEN 6 THEN 'product'
           ELSE 'plant'
       END AS level,
       line_id, operator_code, product_code,
       count(*) AS cycles,
       count(process_end) AS finished_cycles,
       count(*) FILTER (total_seconds > 1800) AS discarded_cycles,
       sum(total_seconds)::BIGINT AS machine_seconds,
       min(timestamp_conveyor) AS first_request,
       max(timestamp_conveyor) AS last_request
FROM ${cycles}
WHERE process_date = DATE '2024-03-04'
GROUP BY GROUPING SETS (
    (line_id, operator_code, product_code), (line_id), (operator_code), (product_code), ()
)
HAVING count(*) > 0
