WITH stored AS MATERIALIZED (
    SELECT line_id, code_timestamp, process_date, start_time, product_code, code_description,
           operator_code, order_id, total_time_minutes, production_time_minutes, is_incomplete,
           is_discarded
    FROM ${process_statistics}
), ordered AS (FROM stored WHERE order_id = 'WO-001000007')
SELECT 'operator' AS lookup_by, * FROM stored
WHERE operator_code = 'OP001004' AND process_date BETWEEN '2024-02-19' AND '2024-03-04'
UNION ALL
SELECT 'order', * FROM ordered
UNION ALL
SELECT 'product', * FROM stored WHERE product_code IN (SELECT product_code FROM ordered)
