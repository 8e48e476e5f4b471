-- Every row of the four statistics tables as text, with its date and the rest of its key.
SELECT 'process_statistics' AS table_name, process_date,
       line_id || ' ' || code_timestamp AS row_key, t::VARCHAR AS content
FROM ${process_statistics} t
UNION ALL
SELECT 'daily_statistics', date, '', t::VARCHAR FROM ${daily_statistics} t
UNION ALL
SELECT 'operator_statistics', start_date, operator_code, t::VARCHAR FROM ${operator_statistics} t
UNION ALL
SELECT 'product_statistics', start_date, product_code, t::VARCHAR FROM ${product_statistics} t
