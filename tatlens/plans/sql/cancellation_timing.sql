-- Cancelled recent shipments per carrier and stage.
SELECT partner,
       CASE WHEN latest_ofd_time IS NOT NULL AND shipment_cancellation_time >= latest_ofd_time THEN 'after_ofd'
            WHEN first_mile_out_time_forward IS NOT NULL AND shipment_cancellation_time >= first_mile_out_time_forward THEN 'before_ofd'
            ELSE 'before_dispatch' END AS stage,
       COUNT(*) AS rows
FROM shipments WHERE dt >= DATE '2024-01-01' AND shipment_cancellation_time IS NOT NULL
GROUP BY 1, 2
