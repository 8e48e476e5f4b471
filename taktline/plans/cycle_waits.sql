SELECT line_id, code_timestamp, process_date, wait_time_minutes, conveyor_to_code_minutes,
       conveyor_to_equipment_minutes, code_to_start_minutes, pre_production_time_minutes
FROM ${timed_cycles}
