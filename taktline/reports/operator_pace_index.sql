SELECT operator_code, count(*) AS cycles, count(DISTINCT product_code) AS product_count,
       sum(total_seconds)::BIGINT AS actual_seconds, sum(standard) AS standard_seconds,
       standard_seconds / actual_seconds AS pace_index
FROM (
    SELECT *, median(total_seconds) OVER (PARTITION BY product_code) AS standard
    FROM ${cycles}
    WHERE process_end IS NOT NULL AND total_seconds BETWEEN 1 AND 1800
      AND product_code IS NOT NULL AND operator_code IS NOT NULL
)
GROUP BY operator_code
