SELECT line_id, grain, date_trunc(grain, process_date)::DATE AS period_start, count(*) AS cycles,
       count(process_end) AS finished_cycles,
       count(*) FILTER (total_seconds > 1800) AS discarded_cycles,
       avg(total_seconds) AS mean_total_seconds,
       count(DISTINCT product_code) AS distinct_products,
       count(DISTINCT operator_code) AS distinct_operators
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ${cycles})
GROUP BY ALL
