WITH rule_sets (rule_set, open_minutes, overlong, words, audit_mask) AS (
    VALUES ('current', 10, 1800, [59, 63], 48), ('proposed', 30, 900, [59, 63, 123, 127], 32)
), windows AS (
    SELECT *, coalesce(next_conveyor, timestamp_conveyor + to_minutes(open_minutes)) AS closes
    FROM ${request_windows}, rule_sets
), scanned AS (
    SELECT *, EXISTS (
        FROM product_scans s
        WHERE s.line_id = w.line_id
            AND date_trunc('second', scanner_timestamp) > timestamp_conveyor
            AND date_trunc('second', scanner_timestamp) <= closes
    ) AS has_scan
    FROM windows w
), ledger AS (
    SELECT rule_set, w.line_id, timestamp_conveyor, count(event_time) AS fact_count,
           bool_or(list_contains(words, status_word)) AS is_completed,
           date_sub(
               'second',
               min(event_time),
               coalesce(min(event_time) FILTER (status_word & 32 <> 0), max(event_time))
           ) > overlong AS is_overlong,
           next_conveyor IS NOT NULL AND count(*) FILTER (status_word & audit_mask <> 0) = 0
               AS is_interrupted
    FROM scanned w
    LEFT JOIN ${reading_per_second} r
        ON r.line_id = if(has_scan, w.line_id, NULL)
        AND event_time > timestamp_conveyor AND event_time <= closes
    GROUP BY rule_set, w.line_id, timestamp_conveyor, next_conveyor, overlong
)
SELECT rule_set, line_id, timestamp_conveyor::DATE AS process_date,
       count(*) AS requests,
       sum(fact_count)::BIGINT AS facts,
       count(*) FILTER (fact_count > 0) AS cycles,
       count(*) FILTER (is_completed) AS completed_cycles,
       count(*) FILTER (is_overlong) AS discarded_cycles,
       count(*) FILTER (is_interrupted) AS interrupted_requests
FROM ledger
GROUP BY ALL
