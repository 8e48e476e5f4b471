SELECT order_id, count(*) AS cycles, count(process_end) AS finished_cycles,
       count(DISTINCT line_id) AS line_count, count(DISTINCT operator_code) AS operator_count,
       count(DISTINCT product_code) AS product_count,
       min(timestamp_conveyor) AS first_request, max(closed_at) AS last_close,
       date_sub('second', first_request, last_close) AS lead_seconds,
       sum(total_seconds)::BIGINT AS machine_seconds
FROM ${cycles}
WHERE order_id <> ''
GROUP BY order_id
