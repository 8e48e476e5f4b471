WITH changes AS (
    SELECT * FROM ${facts}
    WHERE v24_description LIKE 'start%'
    QUALIFY v24_description IS DISTINCT FROM lag(v24_description) OVER (
        PARTITION BY line_id, timestamp_conveyor ORDER BY timestamp_equipment
    )
), paths AS (
    SELECT line_id, timestamp_conveyor,
           string_agg(right(v24_description, 1), '>' ORDER BY timestamp_equipment) AS digits
    FROM changes
    GROUP BY ALL
)
SELECT coalesce(digits, '') AS state_path, count(*) AS cycles,
       count(DISTINCT line_id) AS line_count, count(*) / sum(count(*)) OVER () AS cycle_share,
       avg(total_seconds) AS mean_total_seconds,
       state_path IN ('1>2>3>4>5>6', '1>2>4>5>6') AS is_standard
FROM ${cycles} LEFT JOIN paths USING (line_id, timestamp_conveyor)
GROUP BY digits
