SELECT 'combined_data' AS table_name, timestamp_conveyor::DATE AS process_date,
       count(*) AS row_count, count(DISTINCT (line_id, timestamp_conveyor)) AS cycles
FROM ${facts} GROUP BY ALL
UNION ALL
SELECT 'process_statistics', process_date, count(*), count(*)
FROM ${process_statistics} GROUP BY ALL
UNION ALL
SELECT 'daily_statistics', date, 1, total_processes FROM ${daily_statistics}
UNION ALL
SELECT 'operator_statistics', start_date, count(*), sum(total_processes)::BIGINT
FROM ${operator_statistics} GROUP BY ALL
UNION ALL
SELECT 'product_statistics', start_date, count(*), sum(total_processes)::BIGINT
FROM ${product_statistics} GROUP BY ALL
