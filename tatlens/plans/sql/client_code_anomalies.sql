-- Client codes that are allowed only after trimming and upper-casing.
SELECT mercury_client AS raw_client,
       MIN(upper(regexp_replace(mercury_client, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS normalised_client,
       COUNT(*) AS rows
FROM order_facts
WHERE upper(regexp_replace(mercury_client, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('MP-OTC', 'MP-MARG', 'PE', 'MP')
  AND mercury_client NOT IN ('MP-OTC', 'MP-MARG', 'PE', 'MP')
GROUP BY 1
