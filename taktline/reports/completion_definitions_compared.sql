SELECT *, cycles / sum(cycles) OVER (PARTITION BY line_id) AS line_share
FROM (
    SELECT line_id, is_completed = 1 AS by_status, process_end IS NOT NULL AS by_end_bit,
           coalesce(side_a_end > side_a_start AND side_b_end > side_b_start, false)
               AS by_both_sides,
           coalesce(side_b_end, process_end) IS NOT NULL AS by_audit,
           count(*) AS cycles
    FROM ${cycles}
    GROUP BY ALL
)
