-- Per shipment: status sequence in time order with consecutive repeats collapsed.
WITH l AS (
    SELECT DISTINCT id, task_id, status, CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END AS t FROM trip_task_logs
), r AS (
    SELECT k.shipment_id, l.id, l.status, l.t,
           lag(l.status) OVER (PARTITION BY k.shipment_id ORDER BY l.t, l.id) AS prev
    FROM l JOIN trip_tasks k ON k.task_id = l.task_id
    WHERE l.t IS NOT NULL
)
SELECT shipment_id, list(status ORDER BY t, id) AS sequence, CAST(COUNT(*) AS INTEGER) AS steps
FROM r WHERE prev IS NULL OR status <> prev
GROUP BY 1
