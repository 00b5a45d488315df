-- Rows whose text time is present but unreadable.
SELECT 'trip_tasks' AS source_table, task_id AS row_key, created_on AS raw_value FROM trip_tasks WHERE created_on IS NOT NULL AND CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END IS NULL
UNION ALL SELECT 'trip_task_logs', id, created_on FROM trip_task_logs WHERE created_on IS NOT NULL AND CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END IS NULL
UNION ALL SELECT 'first_mile_logs', id, created_on FROM first_mile_logs WHERE created_on IS NOT NULL AND CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END IS NULL
UNION ALL SELECT 'notes', id, create_time FROM notes WHERE create_time IS NOT NULL
    AND CASE WHEN regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(create_time AS TIMESTAMP) END IS NULL
