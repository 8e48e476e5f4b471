SELECT * EXCLUDE (logged_at) FROM ${decoded_readings}
