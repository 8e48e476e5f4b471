SELECT operator_code, count(*) FILTER (busy > 1) AS overlap_seconds, count(*) AS busy_seconds,
       max(busy) AS peak_lines, first(moment ORDER BY busy DESC, moment) AS first_peak
FROM (SELECT operator_code, moment, count(*) AS busy FROM ${busy_seconds} GROUP BY ALL)
WHERE operator_code IS NOT NULL
GROUP BY ALL
HAVING peak_lines > 1
