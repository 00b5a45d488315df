-- Per shipment of recent tasks: first attempt and first completion, local time (UTC + 5:30).
WITH tasks AS (
    SELECT task_id, shipment_id
    FROM trip_tasks
    WHERE CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
               THEN TRY_CAST(created_on AS TIMESTAMP) END >= TIMESTAMP '2024-01-01 00:00:00'
), logs AS (
    SELECT task_id, status, t
    FROM (
        SELECT task_id, status,
               CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                    THEN TRY_CAST(created_on AS TIMESTAMP) END AS t
        FROM trip_task_logs
        WHERE dt >= DATE '2024-01-01'
    )
    WHERE t >= TIMESTAMP '2024-01-01 00:00:00'
)
SELECT tasks.shipment_id,
       MIN(CASE WHEN logs.status IN ('UNFINISHED', 'POSTPONED', 'CANCELLED', 'COMPLETED') THEN logs.t END)
           + INTERVAL 330 MINUTE AS last_mile_first_attempt_time,
       MIN(CASE WHEN logs.status = 'COMPLETED' THEN logs.t END) + INTERVAL 330 MINUTE AS actual_delivered_time
FROM tasks
LEFT JOIN logs ON tasks.task_id = logs.task_id
GROUP BY tasks.shipment_id
