-- Picker wait minutes in fixed buckets per supplier city (order and warehouse sides only).
WITH r AS (
    SELECT NULLIF(lower(regexp_replace(coalesce(thea_city_name, supplier_city_name), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS city, date_diff('second', w.min_task_created_time, w.min_task_assigned_time) / 60.0 AS x
    FROM (SELECT * FROM order_facts WHERE dt >= DATE '2024-01-01') o
    LEFT JOIN (SELECT * FROM warehouse_orders WHERE dt >= DATE '2024-01-01' AND coalesce(order_category, 'NA') NOT IN ('B2B_CD', 'B2B2B_CD')) w ON w.external_order_id = o.external_order_id
)
SELECT city, CASE WHEN x IS NULL THEN 'null' WHEN x < 0 THEN 'negative' WHEN x < 5 THEN '0-5' WHEN x < 15 THEN '5-15'
                  WHEN x < 30 THEN '15-30' WHEN x < 60 THEN '30-60' ELSE '60+' END AS bucket,
       COUNT(*) AS rows
FROM r GROUP BY 1, 2
