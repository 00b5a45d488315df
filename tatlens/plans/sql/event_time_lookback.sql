-- Task logs loaded and timed on or after the cutoff.
SELECT id, task_id, status, CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END AS event_time_utc FROM trip_task_logs
WHERE dt >= DATE '2024-01-01' AND CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END >= TIMESTAMP '2024-01-01 00:00:00'
