-- Current row per order: the one from the latest load date.
SELECT order_id, order_status, dt FROM (
    SELECT order_id, order_status, dt,
           row_number() OVER (PARTITION BY order_id ORDER BY dt DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
    FROM order_facts
) WHERE rn = 1
