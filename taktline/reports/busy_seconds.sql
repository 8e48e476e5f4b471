-- One row for every second in which a cycle of plausible length was busy.
SELECT line_id, timestamp_conveyor, operator_code, first_equipment,
       unnest(range(first_equipment, closed_at, INTERVAL 1 SECOND)) AS moment
FROM ${cycles}
WHERE total_seconds BETWEEN 1 AND 1800
