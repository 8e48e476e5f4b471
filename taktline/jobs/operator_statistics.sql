WITH covered AS (
    SELECT *, process_date AS start_date, process_date AS end_date
    FROM ${cycles}
    WHERE operator_code IS NOT NULL
)
SELECT * FROM ${operator_figures}
