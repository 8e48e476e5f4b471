WITH centred AS (
    SELECT line_id, timestamp_conveyor, product_code, total_seconds,
           median(total_seconds) OVER (PARTITION BY product_code) AS median_seconds
    FROM ${cycles}
    WHERE process_end IS NOT NULL AND product_code IS NOT NULL
), scaled AS (
    SELECT *, median(abs(total_seconds - median_seconds)) OVER (PARTITION BY product_code)
        AS mad_seconds
    FROM centred
)
SELECT *, (total_seconds - median_seconds) / mad_seconds AS deviation,
       total_seconds > 1800 AS is_discarded
FROM scaled
WHERE mad_seconds > 0 AND abs(total_seconds - median_seconds) > 5 * mad_seconds
