WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY event_time)
        - row_number() OVER (PARTITION BY line_id, current_label ORDER BY event_time) AS island
    FROM ${reading_per_second}
)
SELECT line_id, min(event_time) AS interval_start,
       lead(min(event_time)) OVER (PARTITION BY line_id ORDER BY min(event_time)) AS interval_end,
       current_label, count(*) AS readings,
       date_sub('second', interval_start, interval_end) AS dwell_seconds
FROM islands
GROUP BY line_id, current_label, island
