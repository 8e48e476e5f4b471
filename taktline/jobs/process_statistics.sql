SELECT line_id, code_timestamp, process_date,
       strftime(first_equipment, '%H:%M:%S') AS start_time,
       process_date + first_equipment::TIME AS timestamp_mark,
       product_code, coalesce(code_description, 'NO DESCRIPTION') AS code_description,
       operator_code, order_id, equipment_records_count, total_time_minutes,
       production_time_minutes, wait_time_minutes, conveyor_to_code_minutes,
       conveyor_to_equipment_minutes, code_to_start_minutes, pre_production_time_minutes,
       time_side_a_minutes, auto_flip_time_minutes, manual_flip_time_minutes, time_side_b_minutes,
       final_time_minutes, post_production_time_minutes,
       (process_end IS NULL)::INT AS is_incomplete,
       (total_seconds > 1800)::INT AS is_discarded
FROM ${timed_cycles} LEFT JOIN product_catalog USING (product_code)
