-- Credited flag and whole-unit cashback per order match, both order systems.
WITH credits AS (
    SELECT string_split(reason_info, ' ')[-1] AS child_order_id
    FROM wallet_txns
    WHERE dt >= DATE '2024-01-01' AND reason = 3 AND is_credit = 1
      AND contains(reason_info, 'Priority Delivery Guarantee against order')
), legacy AS (
    SELECT CAST(order_id AS VARCHAR) AS order_id, is_credited, priority_delivery_cashback AS amount
    FROM legacy_orders
    WHERE dt >= DATE '2024-01-01' AND is_credited IS NOT NULL
), entries AS (
    SELECT external_id, CAST(g.gratificationdetail_amount AS VARCHAR) AS amount
    FROM (
        SELECT external_id, unnest(CASE WHEN len(f) > 0 THEN f ELSE [NULL] END) AS g
        FROM (
            SELECT external_id,
                   list_filter(gratification_details, lambda x: x.gratificationdetail_type = 'PRIORITY_DELIVERY_BREACH') AS f
            FROM child_orders
            WHERE dt >= DATE '2024-01-01'
        )
    )
), child AS (
    SELECT e.external_id AS order_id,
           CASE WHEN c.child_order_id IS NOT NULL THEN 1 ELSE 0 END AS is_credited,
           e.amount
    FROM entries e LEFT JOIN credits c ON c.child_order_id = e.external_id
), rows AS (
    SELECT * FROM legacy UNION ALL SELECT * FROM child
)
SELECT order_id,
       CAST(coalesce(is_credited, 0) AS INTEGER) AS cashback_credited_flag,
       CAST(CASE WHEN is_credited = 1 THEN CAST(trunc(TRY_CAST(trim(amount) AS DECIMAL(38, 18))) AS INTEGER) ELSE 0 END
            AS INTEGER) AS priority_delivery_cashback
FROM rows
