SELECT line_id, whole_second AS last_processed_time, write_id, updated_at
FROM ${normalize_timestamps} JOIN cursor_writes USING (write_id, line_id)
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC, write_id DESC) = 1
