-- One row per task-log id, times parsed, status as written.
SELECT DISTINCT id, task_id, shipment_id, status, CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END AS event_time_utc, CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END + INTERVAL 330 MINUTE AS event_time_local, dt
FROM trip_task_logs
