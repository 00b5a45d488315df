-- Legacy cohort orders unknown to the legacy order system.
SELECT order_id, COUNT(*) AS rows
FROM (SELECT * FROM order_facts WHERE dt >= DATE '2024-01-01'
      AND mercury_client IN ('MP-OTC', 'MP-MARG', 'PE', 'MP')
      AND flash_priority_delivery_flag = 1
      AND coalesce(order_category, 'NA') NOT IN ('B2B_CD', 'B2B2B_CD')) o
WHERE order_id NOT LIKE 'C%'
  AND NOT EXISTS (SELECT 1 FROM legacy_orders l WHERE CAST(l.order_id AS VARCHAR) = o.order_id)
GROUP BY 1
