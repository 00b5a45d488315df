-- Completed last-mile deliveries per local one-hour window (distinct log ids and tasks).
WITH c AS (
    SELECT id, task_id, date_trunc('hour', CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END + INTERVAL 330 MINUTE) AS window_start
    FROM trip_task_logs WHERE status = 'COMPLETED' AND CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, COUNT(DISTINCT id) AS completions,
       COUNT(DISTINCT task_id) AS tasks
FROM c GROUP BY 1
