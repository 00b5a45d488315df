-- Per source and load date: rows, distinct whole rows and rows with a NULL first column.
SELECT 'order_facts' AS source_table, dt, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(SUM(CASE WHEN order_id IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_first FROM (SELECT *, COUNT(*) AS c FROM order_facts GROUP BY ALL) GROUP BY dt
UNION ALL
SELECT 'shipments' AS source_table, dt, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(SUM(CASE WHEN shipment_id IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_first FROM (SELECT *, COUNT(*) AS c FROM shipments GROUP BY ALL) GROUP BY dt
UNION ALL
SELECT 'trip_tasks' AS source_table, dt, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(SUM(CASE WHEN task_id IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_first FROM (SELECT *, COUNT(*) AS c FROM trip_tasks GROUP BY ALL) GROUP BY dt
UNION ALL
SELECT 'trip_task_logs' AS source_table, dt, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(SUM(CASE WHEN id IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_first FROM (SELECT *, COUNT(*) AS c FROM trip_task_logs GROUP BY ALL) GROUP BY dt
UNION ALL
SELECT 'first_mile_logs' AS source_table, dt, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(SUM(CASE WHEN id IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_first FROM (SELECT *, COUNT(*) AS c FROM first_mile_logs GROUP BY ALL) GROUP BY dt
UNION ALL
SELECT 'warehouse_orders' AS source_table, dt, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(SUM(CASE WHEN external_order_id IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_first FROM (SELECT *, COUNT(*) AS c FROM warehouse_orders GROUP BY ALL) GROUP BY dt
UNION ALL
SELECT 'notes' AS source_table, dt, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(SUM(CASE WHEN id IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_first FROM (SELECT *, COUNT(*) AS c FROM notes GROUP BY ALL) GROUP BY dt
UNION ALL
SELECT 'note_logs' AS source_table, dt, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(SUM(CASE WHEN id IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_first FROM (SELECT *, COUNT(*) AS c FROM note_logs GROUP BY ALL) GROUP BY dt
UNION ALL
SELECT 'legacy_orders' AS source_table, dt, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(SUM(CASE WHEN order_id IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_first FROM (SELECT *, COUNT(*) AS c FROM legacy_orders GROUP BY ALL) GROUP BY dt
UNION ALL
SELECT 'child_orders' AS source_table, dt, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(SUM(CASE WHEN id IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_first FROM (SELECT *, COUNT(*) AS c FROM child_orders GROUP BY ALL) GROUP BY dt
UNION ALL
SELECT 'wallet_txns' AS source_table, dt, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(SUM(CASE WHEN id IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_first FROM (SELECT *, COUNT(*) AS c FROM wallet_txns GROUP BY ALL) GROUP BY dt
