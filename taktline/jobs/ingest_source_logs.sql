SELECT source_table, line_id, count(*) AS rows_read,
       count(*) - count(DISTINCT source_id) AS repeated_rows,
       count(DISTINCT source_id) FILTER (event_time IS NULL) AS rejected_rows,
       count(DISTINCT source_id) FILTER (event_time IS NOT NULL) AS accepted_rows,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM ${stacked_logs}
GROUP BY ALL
