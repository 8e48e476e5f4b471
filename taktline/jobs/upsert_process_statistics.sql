WITH run_1 AS (
    WITH conveyor_requests AS (FROM conveyor_requests WHERE logged_at < '2024-03-04 12:00:00'),
         product_scans AS (FROM product_scans WHERE logged_at < '2024-03-04 12:00:00'),
         equipment_records AS (FROM equipment_records WHERE logged_at < '2024-03-04 12:00:00')
    SELECT *, 1 AS run FROM ${process_statistics}
), run_2 AS (
    SELECT *, 2 AS run FROM ${process_statistics} WHERE process_date >= DATE '2024-03-04'
)
SELECT v.* EXCLUDE (run) REPLACE (
           first(v.code_timestamp) OVER versions AS code_timestamp,
           first(v.timestamp_mark) OVER versions AS timestamp_mark,
           first(v.operator_code) OVER versions AS operator_code,
           first(v.order_id) OVER versions AS order_id
       ),
       first(run) OVER versions AS created_run, run AS updated_run
FROM (FROM run_1 UNION ALL FROM run_2) v
WINDOW versions AS (
    PARTITION BY line_id, product_code, process_date, start_time ORDER BY run, v.code_timestamp
)
QUALIFY lead(run) OVER versions IS NULL
