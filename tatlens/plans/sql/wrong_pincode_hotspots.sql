-- Top 20 pincodes by distinct shipments flagged for a wrong pincode.
WITH r AS (
    SELECT regexp_replace(o.delivery_pincode, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS pincode, s.shipment_id
    FROM (SELECT * FROM order_facts WHERE dt >= DATE '2024-01-01') o
    JOIN (SELECT * FROM shipments WHERE dt >= DATE '2024-01-01') s ON s.reference_id = o.reference_id
    WHERE s.shipment_status = 'VERIFY' OR s.rerouted_flag = 1
), c AS (
    SELECT pincode, COUNT(DISTINCT shipment_id) AS flagged FROM r WHERE pincode IS NOT NULL AND pincode <> '' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY flagged DESC, pincode ASC) AS INTEGER) AS rank, pincode, flagged
FROM c ORDER BY flagged DESC, pincode ASC LIMIT 20
