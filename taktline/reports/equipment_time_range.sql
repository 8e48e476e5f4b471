SELECT DISTINCT record_id, line_id, event_time, status_word
FROM ${decoded_readings}
WHERE event_time > '2024-02-19 12:00:00' AND event_time <= '2024-03-04 12:00:00'
