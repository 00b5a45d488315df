-- Per cohort order: distinct (milestone, time) pairs sorted by time, then milestone name.
WITH milestones AS (
    SELECT tasks.shipment_id,
           MIN(CASE WHEN logs.status IN ('UNFINISHED', 'POSTPONED', 'CANCELLED', 'COMPLETED') THEN logs.t END)
               + INTERVAL 330 MINUTE AS first_attempt,
           MIN(CASE WHEN logs.status = 'COMPLETED' THEN logs.t END) + INTERVAL 330 MINUTE AS delivered
    FROM (SELECT task_id, shipment_id FROM trip_tasks WHERE CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END >= TIMESTAMP '2024-01-01 00:00:00') tasks
    LEFT JOIN (SELECT * FROM (SELECT task_id, status, CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(created_on AS TIMESTAMP) END AS t FROM trip_task_logs WHERE dt >= DATE '2024-01-01')
               WHERE t >= TIMESTAMP '2024-01-01 00:00:00') logs ON tasks.task_id = logs.task_id
    GROUP BY 1
), cohort AS (
    SELECT * FROM order_facts WHERE dt >= DATE '2024-01-01' AND mercury_client IN ('MP-OTC', 'MP-MARG', 'PE', 'MP')
      AND flash_priority_delivery_flag = 1 AND coalesce(order_category, 'NA') NOT IN ('B2B_CD', 'B2B2B_CD')
), wh AS (
    SELECT * FROM warehouse_orders
    WHERE dt >= DATE '2024-01-01' AND coalesce(order_category, 'NA') NOT IN ('B2B_CD', 'B2B2B_CD')
), ships AS (
    SELECT s.reference_id, s.first_mile_out_time_forward, s.first_ofd_time, m.first_attempt,
           coalesce(m.delivered, s.delivered_time) AS done
    FROM (SELECT * FROM shipments WHERE dt >= DATE '2024-01-01') s LEFT JOIN milestones m ON m.shipment_id = s.shipment_id
), pairs AS (
    SELECT order_id, 'placed' AS milestone, order_placed_at AS "at" FROM cohort
    UNION ALL SELECT order_id, 'ready', max_rfd_time FROM cohort
    UNION ALL SELECT c.order_id, 'picker_created', w.min_task_created_time FROM cohort c JOIN wh w ON w.external_order_id = c.external_order_id
    UNION ALL SELECT c.order_id, 'picker_assigned', w.min_task_assigned_time FROM cohort c JOIN wh w ON w.external_order_id = c.external_order_id
    UNION ALL SELECT c.order_id, 'dispatched', s.first_mile_out_time_forward FROM cohort c JOIN ships s ON s.reference_id = c.reference_id
    UNION ALL SELECT c.order_id, 'ofd', s.first_ofd_time FROM cohort c JOIN ships s ON s.reference_id = c.reference_id
    UNION ALL SELECT c.order_id, 'first_attempt', s.first_attempt FROM cohort c JOIN ships s ON s.reference_id = c.reference_id
    UNION ALL SELECT c.order_id, 'delivered', s.done FROM cohort c JOIN ships s ON s.reference_id = c.reference_id
), d AS (
    SELECT DISTINCT order_id, milestone, "at" FROM pairs WHERE "at" IS NOT NULL
)
SELECT o.order_id, list({'milestone': d.milestone, 'at': d."at"} ORDER BY d."at", d.milestone) AS journey
FROM (SELECT DISTINCT order_id FROM cohort) o JOIN d ON d.order_id = o.order_id
GROUP BY o.order_id
