-- Tasks with more than 200 distinct logs.
SELECT task_id, COUNT(DISTINCT id) AS logs, MIN(CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END) AS first_log, MAX(CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END) AS last_log,
       COUNT(DISTINCT status) AS statuses
FROM trip_task_logs GROUP BY 1 HAVING COUNT(DISTINCT id) > 200
