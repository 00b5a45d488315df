-- Cohort orders whose reference matches no recent shipment.
SELECT order_id, MIN(reference_id) AS reference_id, MIN(order_placed_at) AS order_placed_at
FROM (SELECT * FROM order_facts WHERE dt >= DATE '2024-01-01'
      AND mercury_client IN ('MP-OTC', 'MP-MARG', 'PE', 'MP')
      AND flash_priority_delivery_flag = 1
      AND coalesce(order_category, 'NA') NOT IN ('B2B_CD', 'B2B2B_CD')) o
WHERE NOT EXISTS (SELECT 1 FROM shipments s WHERE s.dt >= DATE '2024-01-01' AND s.reference_id = o.reference_id)
GROUP BY 1
