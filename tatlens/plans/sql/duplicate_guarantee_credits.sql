-- Child orders paid the priority guarantee more than once.
SELECT string_split(reason_info, ' ')[-1] AS child_order_id, COUNT(*) AS credits, CAST(SUM(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount,
       MIN(created_at) AS first_at, MAX(created_at) AS last_at
FROM wallet_txns
WHERE dt >= DATE '2024-01-01' AND reason = 3 AND is_credit = 1
  AND contains(reason_info, 'Priority Delivery Guarantee against order')
GROUP BY 1 HAVING COUNT(*) >= 2
