WITH covered AS (
    SELECT *, process_date AS start_date, process_date AS end_date
    FROM ${process_statistics}
    WHERE product_code IS NOT NULL
)
SELECT * FROM ${product_figures}
