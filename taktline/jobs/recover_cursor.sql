SELECT line_id, saved AS saved_cursor, coalesce(latest, saved) AS last_processed_time,
       CASE WHEN latest IS NULL THEN 'no_facts'
            WHEN saved IS NULL THEN 'initialized'
            WHEN saved > latest THEN 'pulled_back'
            WHEN saved < latest THEN 'advanced'
            ELSE 'unchanged' END AS outcome
FROM (SELECT line_id, last_processed_time AS saved FROM ${upsert_cursor_state})
FULL JOIN (SELECT line_id, max(timestamp_conveyor) AS latest FROM ${facts} GROUP BY ALL)
    USING (line_id)
