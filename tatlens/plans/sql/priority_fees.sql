-- Priority fee rows: legacy charge records and each child express-charge entry.
SELECT CAST(order_id AS VARCHAR) AS order_id, priority_delivery_charge
FROM legacy_orders
WHERE charge_created_at >= TIMESTAMP '2024-01-01 00:00:00'
UNION ALL
SELECT external_id, e.charges_applicablevalue
FROM (
    SELECT external_id,
           unnest(CASE WHEN len(f) > 0 THEN f ELSE [NULL] END) AS e
    FROM (
        SELECT external_id, list_filter(charges, lambda x: x.charges_type = 'EXPRESS_CHARGE') AS f
        FROM child_orders
        WHERE dt >= DATE '2024-01-01'
    )
)
