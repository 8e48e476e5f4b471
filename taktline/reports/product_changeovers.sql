WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY timestamp_conveyor)
        - row_number() OVER (PARTITION BY line_id, product_code ORDER BY timestamp_conveyor)
        AS island
    FROM ${cycles}
    WHERE product_code IS NOT NULL
), runs AS (
    SELECT line_id, product_code, min(timestamp_conveyor) AS run_start,
           arg_max(closed_at, timestamp_conveyor) AS run_end, count(*) AS cycles
    FROM islands
    GROUP BY line_id, product_code, island
)
SELECT line_id, row_number() OVER in_line AS run_number, product_code, run_start, run_end, cycles,
       lag(product_code) OVER in_line AS previous_product,
       date_sub('second', lag(run_end) OVER in_line, run_start) AS changeover_seconds
FROM runs
WINDOW in_line AS (PARTITION BY line_id ORDER BY run_start)
