-- Minutes per fulfilment stage, per recent order, warehouse match and shipment match.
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
), wh AS (
    SELECT * FROM warehouse_orders
    WHERE dt >= DATE '2024-01-01' AND coalesce(order_category, 'NA') NOT IN ('B2B_CD', 'B2B2B_CD')
)
SELECT o.order_id, s.shipment_id,
       CAST(date_diff('second', w.min_task_created_time, w.min_task_assigned_time) / 60.0 AS DOUBLE) AS picker_wait_time,
       CAST(date_diff('second', w.min_task_created_time, coalesce(o.max_rfd_time, s.first_mile_out_time_forward)) / 60.0 AS DOUBLE)
           AS tat_picker_task_rfd,
       CAST(date_diff('second', w.min_task_assigned_time, w.min_store_invoice_generated_time) / 60.0 AS DOUBLE)
           AS tat_picker_task_assigned_wh_billing,
       CAST(date_diff('second', w.max_rfd_time, s.done_time) / 60.0 AS DOUBLE) AS tat_rfd_delivered
FROM (SELECT * FROM order_facts WHERE dt >= DATE '2024-01-01') o
LEFT JOIN wh w ON w.external_order_id = o.external_order_id
LEFT JOIN ships s ON s.reference_id = o.reference_id
