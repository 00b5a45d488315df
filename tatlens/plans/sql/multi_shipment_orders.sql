-- Orders matched to two or more distinct recent shipments.
WITH o AS (SELECT DISTINCT order_id, reference_id FROM order_facts WHERE dt >= DATE '2024-01-01'),
     p AS (SELECT DISTINCT o.order_id, s.shipment_id FROM o JOIN shipments s ON s.reference_id = o.reference_id
           WHERE s.dt >= DATE '2024-01-01')
SELECT order_id, COUNT(*) AS shipments, MIN(shipment_id) AS first_shipment_id, MAX(shipment_id) AS last_shipment_id
FROM p GROUP BY 1 HAVING COUNT(*) >= 2
