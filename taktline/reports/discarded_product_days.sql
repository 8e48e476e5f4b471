SELECT product_code, process_date, count(*) AS discarded_cycles,
       max(total_seconds) AS longest_seconds
FROM ${cycles}
WHERE total_seconds > 1800
GROUP BY ALL
