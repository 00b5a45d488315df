-- Guarantee payouts and the child order named by the last blank-separated token.
SELECT id AS txn_id, vendor_order_id AS parent_order_id, string_split(reason_info, ' ')[-1] AS child_order_id
FROM wallet_txns
WHERE dt >= DATE '2024-01-01' AND reason = 3 AND is_credit = 1
  AND contains(reason_info, 'Priority Delivery Guarantee against order')
