-- Shipments loaded inside the window.
SELECT * FROM shipments WHERE dt >= DATE '2024-01-01'
