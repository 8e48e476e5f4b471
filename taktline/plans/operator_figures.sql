-- Reads "covered": each operator and period with its cycles, or with nulls if it has none.
WITH totals AS (
    SELECT operator_code, start_date, end_date, count(line_id) AS n, sum(time_minutes) AS total,
           sum(time_minutes * time_minutes) AS squares,
           max(time_minutes) AS longest, min(time_minutes) AS shortest,
           sum(is_completed) AS completed, count(DISTINCT product_code) AS products,
           24 * (end_date - start_date) + 1 AS period_hours
    FROM covered
    GROUP BY operator_code, start_date, end_date
)
SELECT operator_code, start_date, end_date, n AS total_processes,
       coalesce((200 * total + n) // (2 * n) / 100, 0) AS average_time_minutes,
       coalesce(longest, 0)::DOUBLE AS max_time_minutes,
       coalesce(shortest, 0)::DOUBLE AS min_time_minutes,
       coalesce(floor((sqrt(40000 * (n * squares - total * total)) + n) / (2 * n)) / 100, 0)
           AS standard_deviation,
       coalesce((20000 * completed + n) // (2 * n) / 100, 0) AS average_efficiency,
       n AS different_products, products AS distinct_product_codes,
       (200 * n + period_hours) // (2 * period_hours) / 100 AS processes_per_hour
FROM totals
