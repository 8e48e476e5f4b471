WITH pass_1 AS MATERIALIZED (
    WITH pass AS (SELECT TIMESTAMP '2024-02-19 12:00:00'),
         cursors AS (SELECT NULL::BIGINT AS line_id, NULL::TIMESTAMP AS cursor_time)
    SELECT *, 1 AS number FROM ${pass_findings}
), pass_2 AS MATERIALIZED (
    WITH pass AS (SELECT TIMESTAMP '2024-03-04 12:00:00'), cursors AS (
        SELECT line_id, max(timestamp_conveyor) AS cursor_time FROM pass_1 WHERE NOT no_scan GROUP BY 1
    )
    SELECT *, 2 AS number FROM ${pass_findings} UNION ALL FROM pass_1
), passes AS MATERIALIZED (
    WITH pass AS (SELECT TIMESTAMP 'infinity'), cursors AS (
        SELECT line_id, max(timestamp_conveyor) AS cursor_time FROM pass_2 WHERE NOT no_scan GROUP BY 1
    )
    SELECT *, 3 AS number FROM ${pass_findings} UNION ALL FROM pass_2
), unscanned AS (
    SELECT line_id, timestamp_conveyor, min(number) AS raised_pass
    FROM passes WHERE no_scan GROUP BY ALL
)
SELECT line_id, timestamp_conveyor, 'no_scan' AS warning, raised_pass,
       min(number) FILTER (number > raised_pass AND NOT no_scan) AS cleared_pass,
       NULL::VARCHAR AS product_code
FROM unscanned JOIN passes USING (line_id, timestamp_conveyor)
GROUP BY line_id, timestamp_conveyor, raised_pass
UNION ALL
SELECT line_id, timestamp_conveyor, 'interrupted', min(number), NULL, NULL
FROM passes WHERE interrupted GROUP BY line_id, timestamp_conveyor
UNION ALL
SELECT line_id, timestamp_conveyor, 'overlong', number, NULL, product_code
FROM passes WHERE overlong
QUALIFY row_number() OVER (
    PARTITION BY product_code, timestamp_conveyor::DATE ORDER BY number, timestamp_conveyor, line_id
) = 1
