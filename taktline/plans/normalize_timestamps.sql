SELECT DISTINCT write_id, line_id, parsed_time IS NOT NULL AS is_valid, parsed_time,
       date_trunc('second', parsed_time) AS whole_second
FROM (
    SELECT *, CASE
        WHEN last_processed_time NOT LIKE '0000%' AND regexp_full_match(
            last_processed_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        ) THEN try_cast(last_processed_time AS TIMESTAMP)
    END AS parsed_time
    FROM cursor_writes
)
