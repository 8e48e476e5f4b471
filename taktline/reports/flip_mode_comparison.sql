SELECT product_code, count(auto_flip) AS auto_cycles, count(*) - auto_cycles AS manual_cycles,
       avg(flip) FILTER (auto_flip IS NOT NULL) AS auto_mean_seconds,
       avg(flip) FILTER (auto_flip IS NULL) AS manual_mean_seconds,
       manual_cycles / count(*) AS manual_share,
       manual_mean_seconds / nullif(auto_mean_seconds, 0) AS manual_to_auto_ratio
FROM (SELECT *, greatest(date_sub('second', side_a_end, side_b_start), 0) AS flip FROM ${cycles})
WHERE product_code IS NOT NULL AND side_a_end IS NOT NULL AND side_b_start IS NOT NULL
  AND total_seconds <= 1800
GROUP BY product_code
