WITH kept AS (
    SELECT *, f AS old FROM (SELECT * EXCLUDE (first_pass) FROM ${incremental_correlation}) f
), correct AS (
    SELECT *, f AS new FROM ${correlate_events} f
)
SELECT line_id, timestamp_conveyor::DATE AS process_date,
       count(*) FILTER (old IS NULL) AS facts_added,
       count(*) FILTER (new IS NULL) AS facts_removed,
       count(*) FILTER (old IS DISTINCT FROM new) - facts_added - facts_removed AS facts_changed,
       count(new) AS facts_after
FROM kept FULL JOIN correct USING (line_id, timestamp_conveyor, code_timestamp, timestamp_equipment)
GROUP BY 1, 2
HAVING bool_or(old IS DISTINCT FROM new)
