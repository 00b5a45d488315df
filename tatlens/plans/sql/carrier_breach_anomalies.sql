-- Carrier-days whose breach share is more than three deviations above the carrier's mean.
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
), daily AS (
    SELECT partner, CAST(order_placed_at AS DATE) AS placed_date, COUNT(*) AS delivered,
           CAST(SUM(breached_flag) AS BIGINT) AS breached, SUM(breached_flag) / COUNT(*) AS share
    FROM arows WHERE done_time IS NOT NULL AND shipment_id IS NOT NULL GROUP BY 1, 2
    HAVING COUNT(*) >= 20
), stats AS (
    SELECT partner, AVG(share) AS m, stddev_pop(share) AS sd FROM daily GROUP BY 1
)
SELECT d.partner, d.placed_date, d.delivered, d.breached, d.share, (d.share - s.m) / s.sd AS z
FROM daily d JOIN stats s ON d.partner IS NOT DISTINCT FROM s.partner
WHERE s.sd > 0 AND (d.share - s.m) / s.sd > 3
