WITH checks AS (
    SELECT line_id, unnest([1, 2, 3, 4]) AS n,
           [side_a_start, side_a_end, side_b_start, side_b_end, process_end] AS times
    FROM ${cycles}
), sensors AS (
    SELECT line_id, ['side_a_start', 'side_a_end', 'side_b_start', 'side_b_end'][n] AS milestone,
           count(*) AS due_cycles, count(*) - count(times[n]) AS missed_cycles
    FROM checks
    WHERE list_count(times[n + 1:]) > 0
    GROUP BY line_id, n
), rates AS (
    SELECT *, missed_cycles / due_cycles AS miss_rate,
           sum(missed_cycles) OVER plant / sum(due_cycles) OVER plant AS plant_rate
    FROM sensors
    WINDOW plant AS (PARTITION BY milestone)
)
SELECT *, (miss_rate - plant_rate) / nullif(sqrt(plant_rate * (1 - plant_rate) / due_cycles), 0)
    AS excess_score
FROM rates
