-- Per carrier: shipments out for delivery, re-sent, and re-sent but delivered.
SELECT partner, COUNT(first_ofd_time) AS with_ofd,
       COUNT(*) FILTER (WHERE latest_ofd_time > first_ofd_time) AS reattempted,
       COUNT(*) FILTER (WHERE latest_ofd_time > first_ofd_time AND delivered_time IS NOT NULL) AS reattempted_delivered,
       CASE WHEN COUNT(first_ofd_time) > 0 THEN COUNT(*) FILTER (WHERE latest_ofd_time > first_ofd_time) / COUNT(first_ofd_time) END
           AS reattempt_share
FROM shipments WHERE dt >= DATE '2024-01-01' GROUP BY 1
