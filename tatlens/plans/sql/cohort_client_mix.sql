-- Cohort size per load date, client, category and order system.
SELECT dt, mercury_client, order_category, CASE WHEN order_id LIKE 'C%' THEN 'child' ELSE 'legacy' END AS system,
       COUNT(*) AS rows, COUNT(DISTINCT order_id) AS orders
FROM (SELECT * FROM order_facts WHERE dt >= DATE '2024-01-01'
      AND mercury_client IN ('MP-OTC', 'MP-MARG', 'PE', 'MP')
      AND flash_priority_delivery_flag = 1
      AND coalesce(order_category, 'NA') NOT IN ('B2B_CD', 'B2B2B_CD')) GROUP BY 1, 2, 3, 4
