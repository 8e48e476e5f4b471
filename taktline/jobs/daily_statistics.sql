-- (200 * n + d) // (2 * d) is n / d in hundredths, rounded half up.
WITH cycles AS MATERIALIZED ${cycles}, calendar AS (
    SELECT unnest(generate_series(min(process_date), max(process_date), INTERVAL 1 DAY))::DATE
        AS date
    FROM cycles
), days AS (
    SELECT date, count(line_id) AS n, sum(time_minutes) AS total,
           sum(time_minutes * time_minutes) AS squares,
           max(time_minutes) AS longest, min(time_minutes) AS shortest,
           count(*) FILTER (is_completed = 1) AS completed,
           count(wait_time_seconds) AS waits, sum(wait_time_seconds) AS waited,
           max(wait_time_seconds) AS longest_wait, min(wait_time_seconds) AS shortest_wait
    FROM calendar LEFT JOIN cycles ON process_date = date
    GROUP BY date
)
SELECT date, n AS total_processes,
       coalesce((200 * total + n) // (2 * n) / 100, 0) AS average_time_minutes,
       coalesce(longest, 0)::DOUBLE AS max_time_minutes,
       coalesce(shortest, 0)::DOUBLE AS min_time_minutes,
       coalesce(floor((sqrt(40000 * (n * squares - total * total)) + n) / (2 * n)) / 100, 0)
           AS standard_deviation,
       completed AS completed_processes, n - completed AS incomplete_processes,
       coalesce((20000 * completed + n) // nullif(2 * n, 0) / 100, 0) AS average_efficiency,
       coalesce((200 * waited + waits) // (2 * waits) / 100, 0) AS average_wait_time_seconds,
       coalesce(longest_wait, 0)::DOUBLE AS max_wait_time_seconds,
       coalesce(shortest_wait, 0)::DOUBLE AS min_wait_time_seconds
FROM days
