-- Reads "covered": each product and period with its process rows. Sums are in hundredths.
WITH totals AS (
    SELECT product_code, start_date, end_date, code_description, count(*) AS n,
           sum(whole) AS total, sum(whole * whole) AS squares,
           sum(round(100 * production_time_minutes)::BIGINT) AS production,
           max(total_time_minutes) AS longest, min(total_time_minutes) AS shortest,
           count(*) FILTER (time_side_a_minutes > 0 AND time_side_b_minutes > 0) AS both_sides
    FROM (SELECT *, round(100 * total_time_minutes)::HUGEINT AS whole FROM covered)
    GROUP BY ALL
)
SELECT product_code, start_date, end_date, code_description, n AS total_processes,
       (2 * total + n) // (2 * n) / 100 AS average_total_time_minutes,
       (2 * production + n) // (2 * n) / 100 AS average_production_time_minutes,
       longest AS max_total_time_minutes, shortest AS min_total_time_minutes,
       floor((sqrt(4 * (n * squares - total * total)) + n) / (2 * n)) / 100 AS standard_deviation,
       (20000 * both_sides + n) // (2 * n) / 100 AS average_efficiency,
       coalesce((1200000 * n + total) // nullif(2 * total, 0) / 100, 0) AS products_per_hour
FROM totals
