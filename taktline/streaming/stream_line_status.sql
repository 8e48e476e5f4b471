SELECT line_id, event_time, record_id, status_word, current_label, history_text,
       max(event_time) FILTER (status_word & 32 <> 0) OVER (PARTITION BY line_id) AS last_end_seen
FROM ${decoded_readings}
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY event_time DESC, record_id) = 1
