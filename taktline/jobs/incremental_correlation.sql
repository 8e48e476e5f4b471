WITH pass_1 AS MATERIALIZED (
    WITH pass AS (SELECT TIMESTAMP '2024-02-19 12:00:00'),
         cursors AS (SELECT NULL::BIGINT AS line_id, NULL::TIMESTAMP AS cursor_time)
    SELECT *, 1 AS first_pass FROM ${pass_facts}
), pass_2 AS MATERIALIZED (
    WITH pass AS (SELECT TIMESTAMP '2024-03-04 12:00:00'),
         cursors AS (SELECT line_id, max(timestamp_conveyor) AS cursor_time FROM pass_1 GROUP BY 1)
    SELECT *, 2 AS first_pass FROM ${pass_facts} UNION ALL FROM pass_1
), pass_3 AS (
    WITH pass AS (SELECT TIMESTAMP 'infinity'),
         cursors AS (SELECT line_id, max(timestamp_conveyor) AS cursor_time FROM pass_2 GROUP BY 1)
    SELECT *, 3 AS first_pass FROM ${pass_facts} UNION ALL FROM pass_2
)
SELECT * FROM pass_3
WHERE timestamp_equipment IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY line_id, timestamp_conveyor, code_timestamp, timestamp_equipment
    ORDER BY first_pass
) = 1
