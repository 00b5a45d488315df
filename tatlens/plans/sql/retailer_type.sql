-- Retail partner type of every recent order row.
SELECT o.order_id, o.partner_id,
       CASE WHEN p.is_retailer_franchise_fofo = 1 OR p.is_retailer_franchise_coco = 1 THEN 'Franchise Retailer'
            WHEN p.is_retailer_inclinincpharmacy = 1 THEN 'InClinic Pharmacy'
            ELSE 'Others' END AS retailer_type
FROM order_facts o LEFT JOIN partners p ON o.partner_id = p.partner_id
WHERE o.dt >= DATE '2024-01-01'
