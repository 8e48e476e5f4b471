SELECT DISTINCT record_id, w.line_id, event_time AS timestamp_equipment, timestamp_conveyor,
       window_end, status_word
FROM ${request_windows} w
JOIN ${decoded_readings} r
    ON r.line_id = w.line_id AND event_time > timestamp_conveyor AND event_time <= window_end
