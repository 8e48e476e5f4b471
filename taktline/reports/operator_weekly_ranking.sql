WITH ranked AS (
    SELECT week_start, operator_code, count(*) AS cycles, count(process_end) AS finished_cycles,
           count(DISTINCT date_trunc('hour', timestamp_conveyor)) AS active_hours,
           finished_cycles / active_hours AS finished_per_hour,
           rank() OVER (PARTITION BY week_start ORDER BY finished_cycles DESC) AS week_rank
    FROM (SELECT *, date_trunc('week', process_date)::DATE AS week_start FROM ${cycles})
    WHERE operator_code IS NOT NULL
    GROUP BY week_start, operator_code
)
SELECT r.*, p.week_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.operator_code = r.operator_code AND p.week_start = r.week_start - 7
