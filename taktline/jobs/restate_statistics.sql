WITH published AS (
    WITH conveyor_requests AS (FROM conveyor_requests WHERE logged_at < '2024-03-04 12:00:00'),
         product_scans AS (FROM product_scans WHERE logged_at < '2024-03-04 12:00:00'),
         equipment_records AS (FROM equipment_records WHERE logged_at < '2024-03-04 12:00:00')
    FROM ${statistics_rows}
)
SELECT table_name, process_date,
       count(*) FILTER (p.content IS NULL) AS rows_added,
       count(*) FILTER (r.content IS NULL) AS rows_removed,
       count(*) FILTER (p.content <> r.content) AS rows_changed,
       count(r.content) AS rows_after
FROM published p FULL JOIN ${statistics_rows} r USING (table_name, process_date, row_key)
GROUP BY table_name, process_date
HAVING bool_or(p.content IS DISTINCT FROM r.content)
