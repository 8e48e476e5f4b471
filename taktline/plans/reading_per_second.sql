SELECT * FROM ${decoded_readings}
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id, event_time ORDER BY record_id) = 1
