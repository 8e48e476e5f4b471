SELECT line_id, code_timestamp, process_date, operator_code, time_minutes, wait_time_seconds,
       is_completed
FROM ${cycles}
