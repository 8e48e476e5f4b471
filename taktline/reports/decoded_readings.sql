WITH words AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_field, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                THEN date_field + try_cast(left(time_field, 8) AS TIME) END AS event_time,
           try_cast(trunc(status_field) AS BIGINT) AS status_word
    FROM equipment_records
), labelled AS (
    SELECT *,
           ['start_phase_' || n FOR n IN range(1, 7) IF status_word & (1 << (n - 1)) <> 0]
               AS labels,
           if(status_field IS NOT NULL AND status_word IS NULL, 'invalid_value', NULL) AS bad
    FROM words
)
SELECT record_id, line_id, event_time, status_word,
       coalesce(bad, labels[-1], 'no_status') AS current_label,
       coalesce(bad, nullif(array_to_string(labels, ' '), ''), 'no_states') AS history_text,
       logged_at
FROM labelled
