-- Latest scan per tracking key by raw text time (NULL last, ties to the larger aggregator id).
SELECT lbn, fm_aggregator_id,
       CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(created_on AS TIMESTAMP) END + INTERVAL 330 MINUTE AS fm_created_on,
       CASE WHEN CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                      THEN TRY_CAST(created_on AS TIMESTAMP) END IS NOT NULL THEN 1 ELSE 0 END AS fm_pickup
FROM (
    SELECT lbn, fm_aggregator_id, created_on,
           row_number() OVER (PARTITION BY lbn ORDER BY created_on DESC NULLS LAST,
                                                        fm_aggregator_id DESC NULLS LAST) AS rn
    FROM first_mile_logs
    WHERE dt >= DATE '2024-01-01'
)
WHERE rn = 1
