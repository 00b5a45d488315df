-- Recent priority orders of the allowed clients outside the B2B categories.
SELECT *
FROM order_facts
WHERE dt >= DATE '2024-01-01'
  AND mercury_client IN ('MP-OTC', 'MP-MARG', 'PE', 'MP')
  AND flash_priority_delivery_flag = 1
  AND coalesce(order_category, 'NA') NOT IN ('B2B_CD', 'B2B2B_CD')
