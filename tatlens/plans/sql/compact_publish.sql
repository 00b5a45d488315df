-- Recent shipments as written and read back: the same bag of rows.
SELECT shipment_id, reference_id, lbn, delivered_time, dt FROM shipments WHERE dt >= DATE '2024-01-01'
