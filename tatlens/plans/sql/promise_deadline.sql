-- Promise deadline: hour-0 promises move to 23:59:59 of their date.
SELECT order_id, committed_expected_delivery_date,
       CASE WHEN committed_expected_delivery_date IS NULL THEN NULL
            WHEN hour(committed_expected_delivery_date) = 0
                THEN CAST(CAST(committed_expected_delivery_date AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND
            ELSE committed_expected_delivery_date END AS end_edd_time
FROM order_facts
WHERE dt >= DATE '2024-01-01'
