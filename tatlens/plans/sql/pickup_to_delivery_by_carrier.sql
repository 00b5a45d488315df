-- Per carrier: minutes from the latest first-mile pickup scan to delivery.
WITH milestones AS (
    SELECT tasks.shipment_id, MIN(CASE WHEN logs.status = 'COMPLETED' THEN logs.t END) + INTERVAL 330 MINUTE AS delivered
    FROM (SELECT task_id, shipment_id FROM trip_tasks WHERE CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END >= TIMESTAMP '2024-01-01 00:00:00') tasks
    LEFT JOIN (SELECT * FROM (SELECT task_id, status, CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END AS t FROM trip_task_logs WHERE dt >= DATE '2024-01-01')
               WHERE t >= TIMESTAMP '2024-01-01 00:00:00') logs ON tasks.task_id = logs.task_id
    GROUP BY 1
), fm AS (
    SELECT lbn, CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END + INTERVAL 330 MINUTE AS pickup FROM (
        SELECT lbn, created_on, row_number() OVER (PARTITION BY lbn ORDER BY created_on DESC NULLS LAST,
                                                   fm_aggregator_id DESC NULLS LAST) AS rn
        FROM first_mile_logs WHERE dt >= DATE '2024-01-01') WHERE rn = 1
), r AS (
    SELECT s.partner, fm.pickup, coalesce(m.delivered, s.delivered_time) AS done
    FROM (SELECT * FROM shipments WHERE dt >= DATE '2024-01-01') s
    LEFT JOIN milestones m ON m.shipment_id = s.shipment_id
    LEFT JOIN fm ON fm.lbn = s.lbn
)
SELECT partner, COUNT(*) AS shipments, SUM(date_diff('second', pickup, done)) / COUNT(*) / 60.0 AS mean_minutes,
       MIN(date_diff('second', pickup, done)) / 60.0 AS min_minutes,
       MAX(date_diff('second', pickup, done)) / 60.0 AS max_minutes
FROM r WHERE pickup IS NOT NULL AND done IS NOT NULL GROUP BY 1
