SELECT line_id, timestamp_conveyor, next_conveyor, count(timestamp_equipment) AS fact_count,
       coalesce(bool_or(field_24 & 48 <> 0), false) AS is_complete
FROM ${request_windows} LEFT JOIN ${facts} USING (line_id, timestamp_conveyor)
WHERE next_conveyor IS NOT NULL
GROUP BY ALL
