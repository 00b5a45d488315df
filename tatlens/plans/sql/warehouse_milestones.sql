-- Warehouse picking, billing and readiness times per recent order match.
SELECT o.order_id,
       w.min_task_created_time AS picker_task_creation_time,
       w.min_task_assigned_time AS picker_task_assigned_time,
       CASE WHEN w.min_store_invoice_generated_time >= o.max_rfd_time THEN w.min_ready_for_billing_time
            ELSE w.min_store_invoice_generated_time END AS wh_billing_time,
       w.min_customer_invoice_generated_time AS cx_billing_time,
       w.max_rfd_time AS wh_rfd_time,
       w.delivery_charge,
       w.total_amount AS gmv
FROM order_facts o
LEFT JOIN (
    SELECT * FROM warehouse_orders
    WHERE dt >= DATE '2024-01-01' AND coalesce(order_category, 'NA') NOT IN ('B2B_CD', 'B2B2B_CD')
) w ON w.external_order_id = o.external_order_id
WHERE o.dt >= DATE '2024-01-01'
