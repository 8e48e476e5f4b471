SELECT line_id, timestamp_conveyor, code_timestamp, timestamp_conveyor::DATE AS process_date,
       product_code, operator_code, order_id,
       count(*) AS equipment_records_count,
       min(timestamp_equipment) AS first_equipment,
       max(timestamp_equipment) AS last_equipment,
       min(timestamp_equipment) FILTER (field_24 & 1 <> 0) AS side_a_start,
       min(timestamp_equipment) FILTER (field_24 & 2 <> 0) AS side_a_end,
       min(timestamp_equipment) FILTER (field_24 & 4 <> 0) AS auto_flip,
       min(timestamp_equipment) FILTER (field_24 & 8 <> 0) AS side_b_start,
       min(timestamp_equipment) FILTER (field_24 & 16 <> 0) AS side_b_end,
       min(timestamp_equipment) FILTER (field_24 & 32 <> 0) AS process_end,
       coalesce(process_end, last_equipment) AS closed_at,
       date_sub('second', first_equipment, closed_at) AS total_seconds,
       date_sub('minute', first_equipment, last_equipment) AS time_minutes,
       date_sub('second', timestamp_conveyor, min(timestamp_equipment) FILTER (field_24 & 63 = 1))
           AS wait_time_seconds,
       (count(*) FILTER (field_24 IN (59, 63)) > 0)::INT AS is_completed
FROM ${facts}
GROUP BY line_id, timestamp_conveyor, code_timestamp, product_code, operator_code, order_id
