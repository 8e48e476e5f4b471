SELECT count(*) AS total_records, count(timestamp_conveyor) AS conveyor_records,
       min(timestamp_conveyor) AS first_conveyor_time,
       max(timestamp_conveyor) AS last_conveyor_time,
       count(DISTINCT (line_id, timestamp_conveyor)) AS unique_conveyor_requests,
       count(DISTINCT (line_id, code_timestamp)) AS unique_codes
FROM ${facts}
