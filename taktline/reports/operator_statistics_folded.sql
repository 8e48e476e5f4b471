-- DuckDB upper-cases letter by letter, so the sharp s, which becomes two letters, is spelled out.
SELECT rtrim(upper(replace(strip_accents(operator_code), 'ß', 'ss')), ' ') AS operator_key,
       process_date, count(DISTINCT operator_code) AS spellings, count(*) AS total_processes,
       (200 * sum(time_minutes) + count(*)) // (2 * count(*)) / 100 AS average_time_minutes,
       (20000 * sum(is_completed) + count(*)) // (2 * count(*)) / 100 AS average_efficiency
FROM ${cycles}
WHERE operator_code IS NOT NULL
GROUP BY ALL
