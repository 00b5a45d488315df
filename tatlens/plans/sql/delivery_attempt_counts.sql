-- Per shipment of recent tasks: attempts, failed attempts before the first completion, completed.
WITH milestones AS (
    SELECT tasks.shipment_id,
           MIN(CASE WHEN logs.status IN ('UNFINISHED', 'POSTPONED', 'CANCELLED', 'COMPLETED') THEN logs.t END)
               + INTERVAL 330 MINUTE AS last_mile_first_attempt_time,
           MIN(CASE WHEN logs.status = 'COMPLETED' THEN logs.t END) + INTERVAL 330 MINUTE AS actual_delivered_time
    FROM (SELECT task_id, shipment_id FROM trip_tasks WHERE CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END >= TIMESTAMP '2024-01-01 00:00:00') tasks
    LEFT JOIN (
        SELECT * FROM (SELECT id, task_id, status, CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END AS t FROM trip_task_logs WHERE dt >= DATE '2024-01-01')
        WHERE t >= TIMESTAMP '2024-01-01 00:00:00'
    ) logs ON tasks.task_id = logs.task_id
    GROUP BY tasks.shipment_id
), a AS (
    SELECT tasks.shipment_id, logs.id, logs.status, logs.t + INTERVAL 330 MINUTE AS t
    FROM (SELECT task_id, shipment_id FROM trip_tasks WHERE CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END >= TIMESTAMP '2024-01-01 00:00:00') tasks
    JOIN (SELECT * FROM (SELECT id, task_id, status, CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END AS t FROM trip_task_logs WHERE dt >= DATE '2024-01-01')
          WHERE t >= TIMESTAMP '2024-01-01 00:00:00') logs ON tasks.task_id = logs.task_id
    WHERE logs.status IN ('UNFINISHED', 'POSTPONED', 'CANCELLED', 'COMPLETED')
)
SELECT m.shipment_id, COUNT(DISTINCT a.id) AS attempts,
       COUNT(DISTINCT CASE WHEN a.status <> 'COMPLETED' AND (m.actual_delivered_time IS NULL OR a.t < m.actual_delivered_time)
                           THEN a.id END) AS failed_before_completion,
       CASE WHEN m.actual_delivered_time IS NOT NULL THEN 1 ELSE 0 END AS completed
FROM milestones m LEFT JOIN a ON a.shipment_id = m.shipment_id
GROUP BY m.shipment_id, m.actual_delivered_time
