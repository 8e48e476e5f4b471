SELECT line_id, date_trunc('hour', moment) AS hour_start, count(*) AS busy_seconds,
       count(DISTINCT timestamp_conveyor) AS active_cycles,
       count(*) FILTER (moment = first_equipment) AS started_cycles,
       count(*) / 3600 AS utilization
FROM ${busy_seconds}
GROUP BY ALL
