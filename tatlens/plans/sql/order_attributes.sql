-- Both order systems: cart-check skip, doctor programme, cart-check turnaround.
SELECT CAST(order_id AS VARCHAR) AS order_id,
       CASE WHEN is_cc_skip THEN 1 ELSE 0 END AS is_cc_skip,
       CASE WHEN is_doctor_program THEN 1 ELSE 0 END AS is_doctor_program,
       cc_tat
FROM legacy_orders
WHERE dt >= DATE '2024-01-01' AND is_priority_delivery = 1
UNION ALL
SELECT external_id,
       CASE WHEN oms_flag = 'New_OMS' THEN is_draft_order END,
       CASE WHEN oms_flag = 'New_OMS' THEN is_teleconsult_order END,
       cc_tat_overall
FROM child_orders
WHERE dt >= DATE '2024-01-01'
