WITH all_cycles AS MATERIALIZED ${cycles}, aged AS (
    SELECT line_id, d.process_date, d.process_date - c.process_date AS age, process_end,
           total_seconds
    FROM (SELECT DISTINCT line_id, process_date FROM all_cycles) d JOIN all_cycles c USING (line_id)
    WHERE age BETWEEN 0 AND 13
)
SELECT line_id, process_date, count(*) FILTER (age = 0) AS cycles,
       count(*) FILTER (age < 7) AS week_cycles,
       count(process_end) FILTER (age < 7) / week_cycles AS week_finish_rate,
       avg(total_seconds) FILTER (age < 7) AS week_mean_seconds,
       count(*) FILTER (age >= 7) AS prior_week_cycles,
       week_cycles / nullif(prior_week_cycles, 0) AS output_ratio
FROM aged
GROUP BY line_id, process_date
