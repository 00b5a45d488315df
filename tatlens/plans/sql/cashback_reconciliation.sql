-- Child orders breached but not credited, or credited without a breach.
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
            SELECT id, task_id, status,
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
), arows0 AS (
    SELECT o.*, s.shipment_id, s.partner, s.delivered_time, s.shipment_cancellation_time, s.latest_ofd_time,
           s.first_mile_out_time_forward, s.first_ofd_time, s.last_mile_first_attempt_time, s.done_time,
           CASE WHEN o.committed_expected_delivery_date IS NULL THEN NULL
                WHEN hour(o.committed_expected_delivery_date) = 0
                    THEN CAST(CAST(o.committed_expected_delivery_date AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND
                ELSE o.committed_expected_delivery_date END AS end_edd_time
    FROM (SELECT * FROM order_facts WHERE dt >= DATE '2024-01-01'
      AND mercury_client IN ('MP-OTC', 'MP-MARG', 'PE', 'MP')
      AND flash_priority_delivery_flag = 1
      AND coalesce(order_category, 'NA') NOT IN ('B2B_CD', 'B2B2B_CD')) o
    LEFT JOIN ships s ON s.reference_id = o.reference_id
), arows AS (
    SELECT *, CASE WHEN end_edd_time >= done_time THEN 1 ELSE 0 END AS edt_adherence_flag,
              CASE WHEN end_edd_time < done_time THEN 1 ELSE 0 END AS breached_flag,
              date_diff('second', order_placed_at, done_time) / 60.0 AS tat
    FROM arows0
), credits AS (
    SELECT string_split(reason_info, ' ')[-1] AS child_order_id FROM wallet_txns
    WHERE dt >= DATE '2024-01-01' AND reason = 3 AND is_credit = 1
      AND contains(reason_info, 'Priority Delivery Guarantee against order')
), cash AS (
    SELECT CAST(order_id AS VARCHAR) AS order_id, is_credited FROM legacy_orders
    WHERE dt >= DATE '2024-01-01' AND is_credited IS NOT NULL
    UNION ALL
    SELECT e.external_id, CASE WHEN c.child_order_id IS NOT NULL THEN 1 ELSE 0 END
    FROM (
        SELECT external_id, unnest(CASE WHEN len(f) > 0 THEN f ELSE [NULL] END) AS g
        FROM (SELECT external_id, list_filter(gratification_details, lambda x: x.gratificationdetail_type = 'PRIORITY_DELIVERY_BREACH') AS f
              FROM child_orders WHERE dt >= DATE '2024-01-01')
    ) e LEFT JOIN credits c ON c.child_order_id = e.external_id
), b AS (
    SELECT order_id, CAST(MAX(breached_flag) AS INTEGER) AS breached FROM arows WHERE order_id LIKE 'C%' GROUP BY 1
), c AS (
    SELECT order_id, MAX(CASE WHEN coalesce(is_credited, 0) = 1 THEN 1 ELSE 0 END) AS credited FROM cash GROUP BY 1
), j AS (
    SELECT b.order_id, b.breached, CAST(coalesce(c.credited, 0) AS INTEGER) AS credited
    FROM b LEFT JOIN c ON c.order_id = b.order_id
)
SELECT order_id, breached, credited,
       CASE WHEN breached = 1 AND credited = 0 THEN 'owed' ELSE 'unearned' END AS status
FROM j WHERE (breached = 1 AND credited = 0) OR (breached = 0 AND credited = 1)
