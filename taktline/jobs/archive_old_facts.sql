SELECT if(timestamp_conveyor < least(latest, TIMESTAMP '2024-03-11'), 'archive', 'live') AS tier,
       line_id, timestamp_conveyor::DATE AS process_date,
       count(*) AS facts, count(DISTINCT timestamp_conveyor) AS cycles,
       min(timestamp_equipment) AS first_equipment, max(timestamp_equipment) AS last_equipment
FROM (SELECT *, max(timestamp_conveyor) OVER (PARTITION BY line_id) AS latest FROM ${facts})
GROUP BY ALL
