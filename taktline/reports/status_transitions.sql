SELECT line_id, current_label AS from_label, to_label, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY line_id, current_label) AS from_share,
       median(dwell_seconds) AS median_dwell_seconds
FROM (
    SELECT *, lead(current_label) OVER (PARTITION BY line_id ORDER BY interval_start) AS to_label
    FROM ${status_dwell_intervals}
)
WHERE to_label IS NOT NULL
GROUP BY line_id, current_label, to_label
