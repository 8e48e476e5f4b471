WITH phases AS (
    SELECT line_id, unnest(['lead_in', 'side_a', 'flip', 'side_b', 'final']) AS phase,
           unnest([greatest(date_sub('second', times[n], times[n + 1]), 0) FOR n IN range(1, 6)])
               AS duration
    FROM (
        SELECT *, [timestamp_conveyor, side_a_start, side_a_end, side_b_start, side_b_end,
                   process_end] AS times
        FROM ${cycles}
    )
    WHERE list_count(times) = 6 AND total_seconds <= 1800
), means AS (
    SELECT DISTINCT line_id, phase, count(*) OVER own AS cycles,
           avg(duration) OVER own AS mean_seconds,
           avg(duration) OVER (PARTITION BY phase) AS plant_mean
    FROM phases
    WINDOW own AS (PARTITION BY line_id, phase)
)
SELECT line_id, phase, cycles, mean_seconds,
       mean_seconds / nullif(sum(mean_seconds) OVER (PARTITION BY line_id), 0) AS time_share,
       mean_seconds / nullif(plant_mean, 0) AS plant_ratio,
       row_number() OVER (PARTITION BY line_id ORDER BY mean_seconds DESC, phase)::INT AS phase_rank
FROM means
