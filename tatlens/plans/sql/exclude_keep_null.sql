-- Recent warehouse orders outside the B2B categories (NULL category kept).
SELECT external_order_id, min_task_created_time, min_task_assigned_time, min_ready_for_billing_time,
       min_store_invoice_generated_time, min_customer_invoice_generated_time, max_rfd_time AS wh_rfd_time,
       delivery_charge, total_amount AS gmv
FROM warehouse_orders
WHERE dt >= DATE '2024-01-01' AND coalesce(order_category, 'NA') NOT IN ('B2B_CD', 'B2B2B_CD')
