WITH asks AS (
    SELECT DISTINCT subject_code, start_date, end_date
    FROM report_periods
    WHERE subject_type = 'product'
), covered AS (
    SELECT * FROM asks JOIN ${process_statistics}
        ON product_code = subject_code AND process_date BETWEEN start_date AND end_date
)
SELECT * FROM ${product_figures}
