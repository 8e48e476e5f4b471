WITH ratios AS MATERIALIZED ${pace_ratios}, splits AS (
    SELECT line_id, change_date,
           count(*) FILTER (process_date < change_date) AS cycles_before,
           count(*) FILTER (process_date >= change_date) AS cycles_after,
           avg(ratio) FILTER (process_date < change_date) AS ratio_before,
           avg(ratio) FILTER (process_date >= change_date) AS ratio_after,
           cycles_before * var_pop(ratio) FILTER (process_date < change_date)
               + cycles_after * var_pop(ratio) FILTER (process_date >= change_date) AS misfit
    FROM (SELECT DISTINCT line_id, process_date AS change_date FROM ratios)
    JOIN ratios USING (line_id)
    GROUP BY line_id, change_date
)
SELECT * EXCLUDE (misfit) FROM splits
WHERE cycles_before > 0
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY round(misfit, 10), change_date) = 1
