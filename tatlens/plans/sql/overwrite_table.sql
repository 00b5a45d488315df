-- Cohort placements after a full replace: the cohort rows' id, placement time and placement date.
SELECT order_id, order_placed_at, CAST(order_placed_at AS DATE) AS dt
FROM order_facts
WHERE dt >= DATE '2024-01-01' AND mercury_client IN ('MP-OTC', 'MP-MARG', 'PE', 'MP')
  AND flash_priority_delivery_flag = 1 AND coalesce(order_category, 'NA') NOT IN ('B2B_CD', 'B2B2B_CD')
