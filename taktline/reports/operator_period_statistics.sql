WITH asks AS (
    SELECT DISTINCT subject_code, start_date, end_date
    FROM report_periods
    WHERE subject_type = 'operator' AND subject_code IS NOT NULL AND start_date <= end_date
), covered AS (
    SELECT * REPLACE (subject_code AS operator_code)
    FROM asks LEFT JOIN ${cycles}
        ON operator_code = subject_code AND process_date BETWEEN start_date AND end_date
)
SELECT * FROM ${operator_figures}
