-- Per source: rows before the cutoff, inside the window, after the run date and undated.
SELECT 'order_facts' AS source_table, COUNT(*) FILTER (WHERE dt < DATE '2024-01-01') AS before, COUNT(*) FILTER (WHERE dt BETWEEN DATE '2024-01-01' AND DATE '2024-03-01') AS inside, COUNT(*) FILTER (WHERE dt > DATE '2024-03-01') AS after, COUNT(*) FILTER (WHERE dt IS NULL) AS undated FROM order_facts
UNION ALL
SELECT 'shipments' AS source_table, COUNT(*) FILTER (WHERE dt < DATE '2024-01-01') AS before, COUNT(*) FILTER (WHERE dt BETWEEN DATE '2024-01-01' AND DATE '2024-03-01') AS inside, COUNT(*) FILTER (WHERE dt > DATE '2024-03-01') AS after, COUNT(*) FILTER (WHERE dt IS NULL) AS undated FROM shipments
UNION ALL
SELECT 'trip_task_logs' AS source_table, COUNT(*) FILTER (WHERE dt < DATE '2024-01-01') AS before, COUNT(*) FILTER (WHERE dt BETWEEN DATE '2024-01-01' AND DATE '2024-03-01') AS inside, COUNT(*) FILTER (WHERE dt > DATE '2024-03-01') AS after, COUNT(*) FILTER (WHERE dt IS NULL) AS undated FROM trip_task_logs
UNION ALL
SELECT 'first_mile_logs' AS source_table, COUNT(*) FILTER (WHERE dt < DATE '2024-01-01') AS before, COUNT(*) FILTER (WHERE dt BETWEEN DATE '2024-01-01' AND DATE '2024-03-01') AS inside, COUNT(*) FILTER (WHERE dt > DATE '2024-03-01') AS after, COUNT(*) FILTER (WHERE dt IS NULL) AS undated FROM first_mile_logs
UNION ALL
SELECT 'warehouse_orders' AS source_table, COUNT(*) FILTER (WHERE dt < DATE '2024-01-01') AS before, COUNT(*) FILTER (WHERE dt BETWEEN DATE '2024-01-01' AND DATE '2024-03-01') AS inside, COUNT(*) FILTER (WHERE dt > DATE '2024-03-01') AS after, COUNT(*) FILTER (WHERE dt IS NULL) AS undated FROM warehouse_orders
UNION ALL
SELECT 'notes' AS source_table, COUNT(*) FILTER (WHERE dt < DATE '2024-01-01') AS before, COUNT(*) FILTER (WHERE dt BETWEEN DATE '2024-01-01' AND DATE '2024-03-01') AS inside, COUNT(*) FILTER (WHERE dt > DATE '2024-03-01') AS after, COUNT(*) FILTER (WHERE dt IS NULL) AS undated FROM notes
UNION ALL
SELECT 'note_logs' AS source_table, COUNT(*) FILTER (WHERE dt < DATE '2024-01-01') AS before, COUNT(*) FILTER (WHERE dt BETWEEN DATE '2024-01-01' AND DATE '2024-03-01') AS inside, COUNT(*) FILTER (WHERE dt > DATE '2024-03-01') AS after, COUNT(*) FILTER (WHERE dt IS NULL) AS undated FROM note_logs
UNION ALL
SELECT 'legacy_orders' AS source_table, COUNT(*) FILTER (WHERE dt < DATE '2024-01-01') AS before, COUNT(*) FILTER (WHERE dt BETWEEN DATE '2024-01-01' AND DATE '2024-03-01') AS inside, COUNT(*) FILTER (WHERE dt > DATE '2024-03-01') AS after, COUNT(*) FILTER (WHERE dt IS NULL) AS undated FROM legacy_orders
UNION ALL
SELECT 'child_orders' AS source_table, COUNT(*) FILTER (WHERE dt < DATE '2024-01-01') AS before, COUNT(*) FILTER (WHERE dt BETWEEN DATE '2024-01-01' AND DATE '2024-03-01') AS inside, COUNT(*) FILTER (WHERE dt > DATE '2024-03-01') AS after, COUNT(*) FILTER (WHERE dt IS NULL) AS undated FROM child_orders
UNION ALL
SELECT 'wallet_txns' AS source_table, COUNT(*) FILTER (WHERE dt < DATE '2024-01-01') AS before, COUNT(*) FILTER (WHERE dt BETWEEN DATE '2024-01-01' AND DATE '2024-03-01') AS inside, COUNT(*) FILTER (WHERE dt > DATE '2024-03-01') AS after, COUNT(*) FILTER (WHERE dt IS NULL) AS undated FROM wallet_txns
