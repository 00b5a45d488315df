-- Distinct cohort order and shipment pairs delivered after the promise deadline.
WITH milestones AS (
    SELECT tasks.shipment_id,
           MIN(CASE WHEN logs.status IN ('UNFINISHED', 'POSTPONED', 'CANCELLED', 'COMPLETED') THEN logs.t END)
               + INTERVAL 330 MINUTE AS last_mile_first_attempt_time,
           MIN(CASE WHEN logs.status = 'COMPLETED' THEN logs.t END) + INTERVAL 330 MINUTE AS actual_delivered_time
    FROM (
        SELECT task_id, shipment_id FROM trip_tasks
        WHERE CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                   THEN TRY_CAST(created_on AS TIMESTAMP) END >= TIMESTAMP '2024-01-01 00:00:00'
    ) tasks
    LEFT JOIN (
        SELECT * FROM (
            SELECT task_id, status,
                   CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                        THEN TRY_CAST(created_on AS TIMESTAMP) END AS t
            FROM trip_task_logs WHERE dt >= DATE '2024-01-01'
        ) WHERE t >= TIMESTAMP '2024-01-01 00:00:00'
    ) logs ON tasks.task_id = logs.task_id
    GROUP BY tasks.shipment_id
), ships AS (
    SELECT s.*, m.last_mile_first_attempt_time, m.actual_delivered_time,
           coalesce(m.actual_delivered_time, s.delivered_time) AS done_time
    FROM (SELECT * FROM shipments WHERE dt >= DATE '2024-01-01') s
    LEFT JOIN milestones m ON m.shipment_id = s.shipment_id
), rows AS (
    SELECT o.order_id, s.shipment_id, CASE WHEN o.committed_expected_delivery_date IS NULL THEN NULL
            WHEN hour(o.committed_expected_delivery_date) = 0
                THEN CAST(CAST(o.committed_expected_delivery_date AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND
            ELSE o.committed_expected_delivery_date END AS end_edd_time, s.done_time
    FROM (SELECT * FROM order_facts WHERE dt >= DATE '2024-01-01'
      AND mercury_client IN ('MP-OTC', 'MP-MARG', 'PE', 'MP')
      AND flash_priority_delivery_flag = 1
      AND coalesce(order_category, 'NA') NOT IN ('B2B_CD', 'B2B2B_CD')) o
    LEFT JOIN ships s ON s.reference_id = o.reference_id
)
SELECT DISTINCT order_id, shipment_id, end_edd_time, done_time
FROM rows
WHERE end_edd_time < done_time
