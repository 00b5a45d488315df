-- Exception markers per recent order and shipment match.
SELECT o.order_id, s.shipment_id,
       CASE WHEN s.delivered_time IS NOT NULL THEN o.order_id END AS delivered_order_id,
       CASE WHEN s.shipment_cancellation_time IS NOT NULL AND s.shipment_cancellation_time >= s.latest_ofd_time
            THEN 1 ELSE 0 END AS cancelled_after_ofd_flag,
       s.is_cust_logistics_delay AS cx_delay_flag,
       CASE WHEN s.shipment_status = 'VERIFY' OR s.rerouted_flag = 1 THEN 1 ELSE 0 END AS wrong_pincode_flag
FROM order_facts o
LEFT JOIN (SELECT * FROM shipments WHERE dt >= DATE '2024-01-01') s ON s.reference_id = o.reference_id
WHERE o.dt >= DATE '2024-01-01'
