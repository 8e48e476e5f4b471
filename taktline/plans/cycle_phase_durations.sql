SELECT line_id, code_timestamp, time_side_a_minutes, auto_flip_time_minutes,
       manual_flip_time_minutes, time_side_b_minutes, final_time_minutes,
       post_production_time_minutes
FROM ${timed_cycles}
