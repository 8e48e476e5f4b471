WITH intervals AS (
    SELECT *,
           closed_at - first_equipment AS total_time_span,
           coalesce(side_b_end, last_equipment) - side_a_start AS production_time_span,
           timestamp_conveyor - lag(process_end) OVER line_day AS wait_time_span,
           code_timestamp - timestamp_conveyor AS conveyor_to_code_span,
           first_equipment - timestamp_conveyor AS conveyor_to_equipment_span,
           first_equipment - code_timestamp AS code_to_start_span,
           first_equipment - timestamp_conveyor AS pre_production_time_span,
           side_a_end - side_a_start AS time_side_a_span,
           if(auto_flip IS NULL, NULL, side_b_start - side_a_end) AS auto_flip_time_span,
           if(auto_flip IS NULL, side_b_start - side_a_end, NULL) AS manual_flip_time_span,
           side_b_end - side_b_start AS time_side_b_span,
           process_end - side_b_end AS final_time_span,
           last_equipment - coalesce(process_end, side_b_end) AS post_production_time_span
    FROM ${cycles}
    WINDOW line_day AS (PARTITION BY line_id, process_date ORDER BY timestamp_conveyor)
), in_minutes AS (
    SELECT *, round(greatest(epoch(COLUMNS('(.*)_span')), 0) / 60, 2) AS "\1_minutes" FROM intervals
)
SELECT * REPLACE (
    CASE WHEN auto_flip IS NULL OR side_b_start IS NULL OR side_a_end IS NOT NULL
         THEN auto_flip_time_minutes END AS auto_flip_time_minutes
)
FROM in_minutes
