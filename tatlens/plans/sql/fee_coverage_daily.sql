-- Per placement date and order system: cohort orders, orders with a fee recorded, coverage share.
WITH cohort AS (
    SELECT DISTINCT CAST(order_placed_at AS DATE) AS placed_date,
           CASE WHEN order_id LIKE 'C%' THEN 'child' ELSE 'legacy' END AS system, order_id
    FROM order_facts
    WHERE dt >= DATE '2024-01-01' AND mercury_client IN ('MP-OTC', 'MP-MARG', 'PE', 'MP')
      AND flash_priority_delivery_flag = 1 AND coalesce(order_category, 'NA') NOT IN ('B2B_CD', 'B2B2B_CD')
), fees AS (
    SELECT DISTINCT order_id FROM (
        SELECT CAST(order_id AS VARCHAR) AS order_id, priority_delivery_charge AS v FROM legacy_orders
        WHERE charge_created_at >= TIMESTAMP '2024-01-01 00:00:00'
        UNION ALL
        SELECT external_id, e.charges_applicablevalue FROM (
            SELECT external_id, unnest(list_filter(charges, lambda x: x.charges_type = 'EXPRESS_CHARGE')) AS e
            FROM child_orders WHERE dt >= DATE '2024-01-01')
    ) WHERE v IS NOT NULL
)
SELECT c.placed_date, c.system, COUNT(*) AS orders, COUNT(f.order_id) AS with_fee, COUNT(f.order_id) / COUNT(*) AS fee_coverage
FROM cohort c LEFT JOIN fees f ON f.order_id = c.order_id
GROUP BY 1, 2
