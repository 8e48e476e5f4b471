SELECT process_date,
       row_number() OVER (PARTITION BY process_date ORDER BY timestamp_conveyor, line_id)
           AS day_position,
       line_id,
       row_number() OVER (PARTITION BY process_date, line_id ORDER BY timestamp_conveyor)
           AS line_position,
       timestamp_conveyor, product_code, operator_code, total_seconds
FROM ${cycles}
ORDER BY process_date, day_position
