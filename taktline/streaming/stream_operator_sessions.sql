WITH scans AS (
    SELECT DISTINCT scan_id, operator_id, line_id, date_trunc('second', scanner_timestamp) AS moment
    FROM product_scans
    WHERE scanner_timestamp IS NOT NULL AND operator_id IS NOT NULL
), paused AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY operator_id ORDER BY moment) AS pause
    FROM scans
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY operator_id ORDER BY moment) AS breaks
    FROM paused
)
SELECT operator_id, min(moment) AS session_start, max(moment) AS session_end,
       count(*) AS scan_count, count(DISTINCT line_id) AS line_count
FROM numbered
GROUP BY operator_id, breaks
