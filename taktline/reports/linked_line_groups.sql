WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT line_id, nullif(work_order, '') AS work_order FROM ${asof_first_scan}
), links AS (
    SELECT DISTINCT a.line_id AS here, b.line_id AS there FROM uses a JOIN uses b USING (work_order)
), reachable AS (
    SELECT line_id, line_id AS here FROM uses
    UNION
    SELECT line_id, there FROM reachable JOIN links USING (here)
), members AS (
    SELECT line_id, min(here) AS group_line_id FROM reachable GROUP BY ALL
)
SELECT DISTINCT line_id, group_line_id,
       count(DISTINCT line_id) OVER (PARTITION BY group_line_id) AS group_lines,
       count(DISTINCT work_order) OVER (PARTITION BY group_line_id) AS group_orders
FROM members JOIN uses USING (line_id)
