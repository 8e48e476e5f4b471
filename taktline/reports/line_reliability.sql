WITH islands AS (
    SELECT line_id, timestamp_conveyor, process_end IS NULL AS failed,
           row_number() OVER (PARTITION BY line_id ORDER BY timestamp_conveyor)
               - row_number() OVER (PARTITION BY line_id, failed ORDER BY timestamp_conveyor)
               AS island
    FROM ${cycles}
), streaks AS (
    SELECT line_id, failed, count(*) AS size, min(timestamp_conveyor) AS began,
           lead(began) OVER (PARTITION BY line_id ORDER BY began) AS ended
    FROM islands
    GROUP BY line_id, failed, island
)
SELECT line_id, sum(size)::BIGINT AS cycles, count(*) FILTER (failed) AS failures,
       coalesce(max(size) FILTER (failed), 0) AS longest_failure_cycles,
       coalesce(sum(size) FILTER (NOT failed), 0) / nullif(failures, 0)
           AS mean_cycles_between_failures,
       avg(epoch(ended - began)) FILTER (failed) AS mean_recovery_seconds
FROM streaks
GROUP BY line_id
