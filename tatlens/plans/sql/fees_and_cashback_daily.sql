-- Priority fees and guarantee cashback per placement date of cohort rows.
WITH cohort AS (SELECT * FROM order_facts WHERE dt >= DATE '2024-01-01'
      AND mercury_client IN ('MP-OTC', 'MP-MARG', 'PE', 'MP')
      AND flash_priority_delivery_flag = 1
      AND coalesce(order_category, 'NA') NOT IN ('B2B_CD', 'B2B2B_CD')), fees AS (
    SELECT CAST(order_id AS VARCHAR) AS order_id, priority_delivery_charge FROM legacy_orders
    WHERE charge_created_at >= TIMESTAMP '2024-01-01 00:00:00'
    UNION ALL
    SELECT external_id, e.charges_applicablevalue FROM (
        SELECT external_id, unnest(CASE WHEN len(f) > 0 THEN f ELSE [NULL] END) AS e
        FROM (SELECT external_id, list_filter(charges, lambda x: x.charges_type = 'EXPRESS_CHARGE') AS f
              FROM child_orders WHERE dt >= DATE '2024-01-01'))
), credits AS (
    SELECT string_split(reason_info, ' ')[-1] AS child_order_id FROM wallet_txns
    WHERE dt >= DATE '2024-01-01' AND reason = 3 AND is_credit = 1
      AND contains(reason_info, 'Priority Delivery Guarantee against order')
), cash0 AS (
    SELECT CAST(order_id AS VARCHAR) AS order_id, is_credited, priority_delivery_cashback AS amount FROM legacy_orders
    WHERE dt >= DATE '2024-01-01' AND is_credited IS NOT NULL
    UNION ALL
    SELECT e.external_id, CASE WHEN c.child_order_id IS NOT NULL THEN 1 ELSE 0 END, CAST(e.g.gratificationdetail_amount AS VARCHAR)
    FROM (
        SELECT external_id, unnest(CASE WHEN len(f) > 0 THEN f ELSE [NULL] END) AS g
        FROM (SELECT external_id, list_filter(gratification_details, lambda x: x.gratificationdetail_type = 'PRIORITY_DELIVERY_BREACH') AS f
              FROM child_orders WHERE dt >= DATE '2024-01-01')
    ) e LEFT JOIN credits c ON c.child_order_id = e.external_id
), cash AS (
    SELECT order_id, coalesce(is_credited, 0) AS flag,
           CASE WHEN is_credited = 1 THEN CAST(trunc(TRY_CAST(trim(amount) AS DECIMAL(38, 18))) AS INTEGER) ELSE 0 END AS amount,
           1 AS m
    FROM cash0
)
SELECT CAST(o.order_placed_at AS DATE) AS placed_date, COUNT(*) AS rows,
       SUM(f.priority_delivery_charge) AS fee_total,
       CAST(SUM(CASE WHEN c.m IS NULL THEN 0 ELSE c.amount END) AS BIGINT) AS cashback_total,
       COUNT(DISTINCT CASE WHEN c.flag = 1 THEN o.order_id END) AS credited_orders
FROM cohort o LEFT JOIN fees f ON f.order_id = o.order_id LEFT JOIN cash c ON c.order_id = o.order_id
GROUP BY 1
