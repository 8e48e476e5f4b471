SELECT line_id, count(*) AS cycles, min(process_date) AS first_date, max(process_date) AS last_date,
       avg(ratio) AS mean_ratio,
       regr_intercept(ratio, x) + regr_slope(ratio, x) * min(x) AS start_ratio,
       regr_intercept(ratio, x) + regr_slope(ratio, x) * max(x) AS end_ratio
FROM (SELECT *, process_date - min(process_date) OVER () AS x FROM ${pace_ratios})
GROUP BY line_id
HAVING first_date < last_date
