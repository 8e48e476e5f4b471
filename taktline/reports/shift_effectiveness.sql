WITH listed AS (
    SELECT line_id, date_trunc('second', shift_start) AS opens,
           date_trunc('second', shift_end) AS due, greatest(planned_break_seconds, 0) AS pause
    FROM shift_calendar
    WHERE opens < due
    QUALIFY row_number() OVER (PARTITION BY line_id, opens ORDER BY shift_id) = 1
), shifts AS (
    SELECT line_id, opens,
           least(due, lead(opens) OVER (PARTITION BY line_id ORDER BY opens)) AS closes,
           date_sub('second', opens, closes) - pause AS planned_seconds
    FROM listed
), shown AS (
    SELECT product_code, min(total_seconds) AS best, avg(total_seconds) AS mean
    FROM ${cycles}
    WHERE side_a_start < side_a_end AND side_a_end < side_b_start
        AND side_b_start < side_b_end AND side_b_end < process_end
    GROUP BY product_code
), paced AS (
    SELECT *,
           if(ideal_cycle_seconds > 0 AND (mean IS NULL OR ideal_cycle_seconds <= mean),
              ideal_cycle_seconds, best) AS ideal,
           if(ideal < total_seconds, ideal / total_seconds, 1) AS pace
    FROM ${cycles}
    LEFT JOIN shown USING (product_code)
    LEFT JOIN product_standards USING (product_code)
), pieces AS (
    SELECT s.*, pace, process_end, closed_at <= closes AS is_closed,
           date_sub('second', greatest(first_equipment, opens), least(closed_at, closes)) AS seconds
    FROM shifts s
    LEFT JOIN paced c ON c.line_id = s.line_id AND closed_at > opens AND first_equipment <= closes
    WHERE planned_seconds > 0
)
SELECT line_id, opens AS shift_start, closes AS shift_end, planned_seconds,
       count(*) FILTER (is_closed) AS cycles,
       coalesce(sum(seconds) FILTER (pace IS NOT NULL), 0)::BIGINT AS busy_seconds,
       least(busy_seconds / planned_seconds, 1) AS availability,
       if(busy_seconds > 0, sum(seconds * pace) / busy_seconds, 0) AS performance,
       if(cycles > 0, count(process_end) FILTER (is_closed) / cycles, 0) AS quality,
       availability * performance * quality AS effectiveness
FROM pieces
GROUP BY line_id, opens, closes, planned_seconds
