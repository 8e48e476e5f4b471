SELECT * EXCLUDE (closed_at, time_minutes, wait_time_seconds, is_completed) FROM ${cycles}
